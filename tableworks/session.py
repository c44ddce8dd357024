"""Session helpers: building a session and finding the shared work folder.

Jobs that write tables, cut lineage or keep streaming checkpoints put their
files under the folder the cluster names in ``spark.checkpoint.dir``. On a
cluster that setting must point at shared storage; only a local-mode session
without it gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app: str = "tableworks",
                  shuffle_partitions: int | None = None,
                  checkpoint_dir: str | None = None) -> SparkSession:
    """Session with the settings these jobs assume: ANSI on, AQE on, UTC, no UI."""
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.ansi.enabled", "true")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if checkpoint_dir:
        builder = builder.config(_CHECKPOINT_CONF, checkpoint_dir)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """Shared folder for written tables, checkpoints and stream state.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint dir). A
    local-mode session without one gets a fresh temporary folder, which is
    also registered as the checkpoint dir; any other session must set it.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get(_CHECKPOINT_CONF, None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {_CHECKPOINT_CONF} to a shared folder before running tableworks jobs")
        root = tempfile.mkdtemp(prefix="tableworks-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job``; runs never share or overwrite folders."""
    return f"{work_root(spark)}/{job}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint into the shared work folder.

    Used where later steps must see exactly the same partitioning and row
    order twice (dense numbering), and survives the loss of executors.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)
