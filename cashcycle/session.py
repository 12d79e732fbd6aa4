"""Spark session configuration and tuning helpers."""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# These settings only affect performance and memory usage, never results.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
    # Keep long random forest jobs from starving the many short boosting jobs.
    "spark.scheduler.mode": "FAIR",
    # Optimise skewed joins even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Above 2,000 partitions Spark averages block sizes, which would hide a hot key.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Checkpoint only the state changes of each micro-batch instead of a full snapshot.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Avoid a sort when writing tables partitioned by variant.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    # The JVM does not JIT-compile larger methods, so split the generated code for wide stages.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # JVM case mapping matches ICU and avoids seconds of lookup table setup on every executor.
    "spark.sql.icu.caseMappings.enabled": "false",
    # A job runs hundreds of distinct stages; the default of 100 would cause repeated compilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a call site for every column makes wide plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Local mode runs tasks in the driver, where throughput matters more than short GC pauses.
_LOCAL_JAVA_OPTIONS = (
    "-XX:+IgnoreUnrecognizedVMOptions -XX:-UseG1GC -XX:+UseParallelGC -XX:+UseTransparentHugePages"
    " -XX:InitialRAMPercentage=12 -XX:MetaspaceSize=512m -XX:ReservedCodeCacheSize=400m"
)

# Below this input size on disk, creating a separate session takes longer than the step itself.
_TUNING_THRESHOLD_BYTES = 2**20
# Spark's estimate for a source of unknown size exceeds this value.
_UNKNOWN_SIZE_BYTES = 2**60
# Feature tables are roughly 20 times larger in memory than on disk.
_WIDE_BYTES_PER_TASK = 16 * 2**20


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``."""
    builder = SparkSession.builder.appName("cashcycle")
    if master:
        builder = builder.master(master)
    if master and master.startswith("local"):
        builder = builder.config("spark.driver.defaultJavaOptions", _LOCAL_JAVA_OPTIONS)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def cache_bytes(spark: SparkSession) -> int:
    """Return the total storage memory of all active executors, in bytes."""
    status = spark.sparkContext._jsc.sc().getExecutorMemoryStatus().toList()
    entries = [status.apply(index) for index in range(status.size())]
    max_memory = {entry._1(): entry._2()._1() for entry in entries}
    driver = spark.sparkContext._jsc.env().blockManager().blockManagerId().hostPort()
    # The driver only caches data in local mode, where it also runs the tasks.
    return (
        sum(size for address, size in max_memory.items() if address != driver)
        or max_memory[driver]
    )


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the total input size of ``rows`` is within the broadcast join threshold."""
    limit = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return _input_bytes(rows) <= limit


def fits_one_task(rows: DataFrame) -> bool:
    """Return whether the total input size of ``rows`` fits in a single input partition."""
    limit = (
        rows.sparkSession._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    return _input_bytes(rows) <= limit


def _input_bytes(rows: DataFrame) -> int:
    sources = rows._jdf.queryExecution().analyzed().collectLeaves()
    sizes = [
        sources.apply(index).stats().sizeInBytes() for index in range(sources.size())
    ]
    return sum(int(str(size)) for size in sizes)


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Copy the config to a new session and apply ``settings`` without affecting other jobs."""
    new_session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if new_session.conf.get(key, None) != value:
            new_session.conf.set(key, value)
    for key, value in settings.items():
        new_session.conf.set(key, value)
    return new_session


def with_default_settings(rows: DataFrame, settings: Mapping[str, str]) -> DataFrame:
    """Return ``rows`` in a session that uses ``settings`` as defaults for any unset keys.

    The original session is not modified: if any key is unset, the result uses a cloned session.
    """
    spark = rows.sparkSession
    missing_settings = {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }
    if not missing_settings:
        return rows
    view = f"cashcycle_{uuid.uuid4().hex}"
    rows.createGlobalTempView(view)
    try:
        database = spark.conf.get("spark.sql.globalTempDatabase")
        return clone_session(spark, missing_settings).table(f"{database}.{view}")
    finally:
        spark.catalog.dropGlobalTempView(view)


def with_wide_table_settings(rows: DataFrame) -> DataFrame:
    """Apply settings tuned for wide tables to ``rows`` using :func:`with_default_settings`.

    Generated methods stay small enough for the JVM to JIT-compile, and the partition count scales
    with the input size so that each task's sort fits in memory.
    """
    n_bytes = _input_bytes(rows)
    if not _TUNING_THRESHOLD_BYTES < n_bytes < _UNKNOWN_SIZE_BYTES:
        return rows
    method_limit_key = "spark.sql.codegen.hugeMethodLimit"
    settings = {method_limit_key: RECOMMENDED_SETTINGS[method_limit_key]}
    n_partitions = n_bytes // _WIDE_BYTES_PER_TASK
    if n_partitions > get_shuffle_partitions(rows.sparkSession):
        settings["spark.sql.adaptive.coalescePartitions.initialPartitionNum"] = str(
            n_partitions
        )
    return with_default_settings(rows, settings)


@contextmanager
def temporary_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Override a SQL setting for actions inside the block and restore it on exit."""
    previous = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)
