"""Session helpers: a tuned local session for tests and tools, and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"

# Bytes of a row group in tables that later passes read.  One task reads a row group whole, so small
# ones let Spark deal the rows evenly over the tasks.
ROW_GROUP_BYTES = 8 << 20

# Temporary folders of local sessions without a configured one, by application id.
_LOCAL_DIRS: dict[str, str] = {}
# Folders named by callers that this process has written; only these may be replaced.
_WRITTEN: set[str] = set()


def local_session(cores: int = 8, app: str = "affectflow") -> SparkSession:
    """Build (or reuse) a local session with settings suited to this library.

    On a cluster, create the session with the cluster's own settings instead;
    the library only reads ``spark.checkpoint.dir`` from it.
    """
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "16g")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, with its scheme.

    Jobs write their persisted tables, models and checkpoints below it, so every
    executor sees them.  When the setting is missing on a local master (tests,
    a laptop) a fresh temporary folder takes its place; on a cluster a missing
    setting is an error, because a machine-local folder would not be visible to
    the executors.
    """
    conf = spark.conf.get(_CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if conf:
        return conf.rstrip("/")
    context = spark.sparkContext
    if not context.master.startswith("local") or context.master.startswith("local-cluster"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder all executors share"
        )
    if context.applicationId not in _LOCAL_DIRS:
        path = tempfile.mkdtemp(prefix="affectflow-")
        context.setCheckpointDir(path)
        _LOCAL_DIRS[context.applicationId] = path
    return _LOCAL_DIRS[context.applicationId]


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A new folder for one call's outputs in the shared folder.

    No two calls get the same folder, so a later call never touches the files
    that an earlier call's DataFrame still reads.
    """
    return "/".join([shared_dir(spark), "affectflow", uuid.uuid4().hex, *parts])


def stage_table(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder below the shared folder and read it back.

    Used where several passes read the same expensive intermediate: the passes
    then read files instead of recomputing, and the lineage is cut, so a lost
    executor only costs re-reading a file.
    """
    path = job_dir(spark, "stage", name)
    evenly_read(df.write).parquet(path)
    return spark.read.parquet(path)


def evenly_read(writer: DataFrameWriter) -> DataFrameWriter:
    """A Parquet writer with row groups that Spark can spread over all tasks."""
    return writer.option("parquet.block.size", ROW_GROUP_BYTES)


def write_mode(spark: SparkSession, path: str) -> str:
    """'errorifexists' on the first write to a folder, 'overwrite' on later ones.

    A rerun replaces the output that this process wrote before, and nothing else.
    """
    if path in _WRITTEN:
        return "overwrite"
    _WRITTEN.add(path)
    return "errorifexists"


def save_model(spark: SparkSession, model, path: str) -> None:
    """Save a fitted pipeline; only a folder this process has written is replaced."""
    writer = model.write()
    if write_mode(spark, path) == "overwrite":
        writer = writer.overwrite()
    writer.save(path)
