"""Typed access to the raw input tables stored as Parquet, one file or folder per table.

Schemas are fixed, never inferred: each table is read with its declared
columns and types, so a job's plan only ever scans the columns it uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Declared schemas of the raw inputs, as Spark DDL.
SCHEMAS: dict[str, str] = {
    "product_csv": "product_id BIGINT, name STRING, category STRING, price DOUBLE, line_no BIGINT",
    "customer_csv": "customer_id BIGINT, name STRING, region STRING, line_no BIGINT",
    "sale_csv": ("sale_id BIGINT, sale_date STRING, product_id BIGINT, customer_id BIGINT, "
                 "quantity INT, amount DOUBLE, line_no BIGINT"),
    "students": "student_id BIGINT, full_name STRING, group_number STRING",
    "subjects": "subject_id BIGINT, subject_name STRING",
    "grades": ("grade_id BIGINT, student_id BIGINT, subject_id BIGINT, grade INT, "
               "created_at TIMESTAMP_NTZ"),
    "attendance": "attendance_id BIGINT, student_id BIGINT, date_attended DATE, status STRING",
    "attendance_fixes": ("fix_id BIGINT, student_id BIGINT, date_attended DATE, status STRING, "
                         "entered_at TIMESTAMP_NTZ"),
    "notes": "note_id BIGINT, student_id BIGINT, note_text STRING, created_at TIMESTAMP_NTZ",
    "device_lines": "line_no BIGINT, line STRING",
    "accounts": ("account_number STRING, owner_name STRING, kind STRING, balance DOUBLE, "
                 "interest_rate DOUBLE"),
    "operations": ("account_number STRING, seq BIGINT, op STRING, value DOUBLE, "
                   "entered_at TIMESTAMP_NTZ"),
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one raw table from ``folder`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))
