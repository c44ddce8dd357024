"""Running streaming jobs to completion over file sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


def file_stream(spark: SparkSession, source: str, schema: str, files_per_batch: int | None = None
                ) -> DataFrame:
    """Parquet files arriving in ``source``, oldest first, ``files_per_batch`` per micro-batch."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def run_available(df: DataFrame, path: str, checkpoint: str, partition_by: list[str] | None = None,
                  name: str | None = None, wait: bool = True,
                  state_partitions: int | None = None) -> StreamingQuery:
    """Append ``df`` to a Parquet table at ``path`` until the source has no new data.

    The file sink and the checkpoint make the output exactly-once: a query
    stopped at any point and restarted from ``checkpoint`` neither loses nor
    repeats rows. With ``wait=False`` the running query is returned at once.

    ``state_partitions`` sets the number of state-store partitions of a new
    checkpoint (a restarted query keeps the number it started with); it
    applies only while the query starts, which is when a stream copies the
    session's settings.
    """
    writer = (df.writeStream.format("parquet").outputMode("append")
              .option("path", path).option("checkpointLocation", checkpoint)
              .trigger(availableNow=True))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if name:
        writer = writer.queryName(name)
    spark = df.sparkSession
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    if state_partitions:
        spark.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    try:
        query = writer.start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    if wait:
        query.awaitTermination()
    return query
