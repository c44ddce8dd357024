"""Reading corpus tables, and small helpers that the operators share."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tableworks.session import run_folder
from tableworks.sources.tables import table_path

#: Rows of an Arrow batch turned into Python objects at a time.
_SLICE = 256


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The table of documents: doc_id, text, lang, source, n_chars."""
    return spark.read.parquet(table_path(folder, "documents"))


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of Arrow batches as tuples, a few hundred in memory at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, _SLICE):
            part = batch.slice(start, _SLICE)
            yield from zip(*(column.to_pylist() for column in part.columns), strict=True)


def batches_of(found: Iterator[tuple], schema: pa.Schema, most: int = 1024,
               most_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Tuples as Arrow batches, cut by rows and by the bytes of their strings and binaries."""
    held: list[tuple] = []
    size = 0
    for row in found:
        held.append(row)
        size += sum(len(v) for v in row if isinstance(v, (str, bytes)))
        if len(held) >= most or size >= most_bytes:
            yield _batch(held, schema)
            held, size = [], 0
    if held:
        yield _batch(held, schema)


def _batch(held: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(column, kind.type) for column, kind in zip(zip(*held, strict=True), schema, strict=True)],
        schema=schema)


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    Later steps then read finished files, so the loss of an executor repeats
    no earlier work and every step sees the same rows.
    """
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
