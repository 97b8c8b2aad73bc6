"""Spark session configuration and the shared directory for intermediate data."""

import tempfile

from pyspark.sql import SparkSession

# Defaults applied to every job, unless the session already sets them.
JOB_SETTINGS = {
    # The generated method that cleans forty columns can exceed 8000 bytes, above which the JVM skips JIT
    # compilation. With this limit Spark splits the codegen stage instead, which is many times faster.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Point blocks are large values. Sending one per batch avoids a huge buffer and overlaps Python work with JVM reads.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2 << 20),
    # Streaming deduplication keeps every update ID in state, so use a disk-backed state store.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

SESSION_SETTINGS = JOB_SETTINGS | {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A study has a few hundred distinct codegen stages, which are reused across iterations.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every expression dominates planning on wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Each k-means iteration exchanges data with a Python worker, which over TCP would stall on delayed ACKs.
    "spark.python.unix.domain.socket.enabled": "true",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. `master` defaults to the one set by spark-submit."""
    builder = SparkSession.builder.appName("cohortmill").config(
        map=SESSION_SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def apply_job_settings(spark: SparkSession) -> None:
    """Apply JOB_SETTINGS to an existing session without overriding values that are already set."""
    for key, value in JOB_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def shared_folder(spark: SparkSession) -> str:
    """Return the folder named by `spark.checkpoint.dir`, which every executor can reach.

    A local session without the setting gets a temporary folder. On a cluster a
    machine-local folder would lose data with its executor, so that is an error.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="cohortmill-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def scratch_folder(spark: SparkSession) -> str:
    """Return the directory for all of an application's temporary tables, so one cleanup rule can remove them later."""
    return f"{shared_folder(spark)}/cohortmill-{spark.sparkContext.applicationId}"
