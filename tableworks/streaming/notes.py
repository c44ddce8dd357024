"""Note search vectors and postings kept current as notes arrive in a stream.

Each arriving note gets its search vector (same expressions as the batch
job). One streaming query appends the notes with their vectors, a second one
reads these and appends their postings. Each has its own checkpoint and the
exactly-once file sink, so a stop and restart loses and repeats nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tableworks.plans.search import postings, with_search_vectors
from tableworks.sources.tables import SCHEMAS
from tableworks.streaming.common import file_stream, run_available


def index_notes_stream(spark: SparkSession, source: str, out: str, files_per_batch: int | None = None) -> None:
    """Run (or resume) the note indexing streams from ``source`` until caught up."""
    notes = with_search_vectors(file_stream(spark, source, SCHEMAS["notes"], files_per_batch))
    run_available(notes, f"{out}/notes", f"{out}/_checkpoint_notes")
    notes = spark.readStream.schema(notes.schema).parquet(f"{out}/notes")
    run_available(postings(notes), f"{out}/postings", f"{out}/_checkpoint_postings")


def stream_postings(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema("lexeme STRING, note_id BIGINT").parquet(f"{out}/postings")
