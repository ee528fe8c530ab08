"""SparkSession builders that apply the recommended job configuration."""

from pyspark.sql import SparkSession

# Streaming state is stored in RocksDB because it can outgrow the heap. DataFrame debugging is disabled because
# capturing the call site of every column takes longer than building the plan.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Without its native library, Hadoop spawns a subprocess for every local file it creates or renames. Local renames are
# atomic and tables track their own commits, so the FileSystem API is sufficient and _SUCCESS markers are unnecessary.
_LOCAL_DISK_SETTINGS = {
    "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


def submitted_session() -> SparkSession:
    """Get or create the session for an application launched by ``spark-submit``, which sets the master."""
    return (
        SparkSession.builder.appName("leafmill")
        .config(map=RECOMMENDED_SETTINGS)
        .getOrCreate()
    )


def local_session(
    threads: int | str = "*", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode session for development and tests."""
    defaults = {
        "spark.sql.shuffle.partitions": "8",
        # With isolation enabled, every stream recompiles its generated code, which dominates run time on small data.
        "spark.sql.artifact.isolation.enabled": "false",
        # Large enough to cache the generated classes of entire jobs, so later runs avoid recompiling them.
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    builder = SparkSession.builder.master(f"local[{threads}]").appName("leafmill")
    return builder.config(
        map=RECOMMENDED_SETTINGS | _LOCAL_DISK_SETTINGS | defaults | (settings or {})
    ).getOrCreate()
