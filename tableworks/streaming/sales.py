"""Sales fact load as a stream: exactly-once, restartable, duplicates refused across batches.

Sale rows arrive as Parquet files. Each micro-batch is loaded like a file of the batch
job: rows are judged by column expressions and against the sale ids already loaded, and
within one micro-batch the smallest ``line_no`` wins. A batch that runs again after a
stop is recognised by its number, so nothing is lost or stored twice.

Running the stream over the file in line order gives exactly the batch fact table,
whatever the batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tableworks.plans.sales import append_sales
from tableworks.sources.tables import SCHEMAS
from tableworks.streaming.common import file_stream


def load_sales_stream(spark: SparkSession, source: str, warehouse: str, files_per_batch: int | None = None,
                      wait: bool = True) -> StreamingQuery:
    """Run (or resume) the streaming fact load of ``source`` into ``warehouse`` until caught up."""
    def load(rows: DataFrame, number: int) -> None:
        rows.sparkSession.conf.set("spark.sql.adaptive.enabled", "true")  # off in a stream's own session
        append_sales(rows, warehouse, f"batch {number}")

    query = (file_stream(spark, source, SCHEMAS["sale_csv"], files_per_batch).writeStream.foreachBatch(load)
             .option("checkpointLocation", f"{warehouse}/_checkpoint").trigger(availableNow=True).start())
    if wait:
        query.awaitTermination()
    return query
