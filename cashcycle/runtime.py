"""Scratch space on shared storage, lineage truncation and concurrent Spark actions."""

import re
import tempfile
import uuid
from collections.abc import Callable, Hashable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from threading import Condition
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from cashcycle.session import cache_bytes, with_wide_table_settings
from cashcycle.sources.filesystem import Location

MAX_CONCURRENT_ACTIONS = 12
# Leave the remaining memory for concurrent sorts and joins.
_RESERVABLE_FRACTION = 0.8

Name = TypeVar("Name", bound=Hashable)
Result = TypeVar("Result")

_scoped_scratch_dirs: ContextVar[list[Location]] = ContextVar(
    "scratch folders of the innermost scope"
)
_reserved: list[int] = []
_reservation_condition = Condition()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a session that runs in a single process may leave it unset; it then gets a temporary
    folder.
    """
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", context.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="cashcycle-"))
    return context.getCheckpointDir()


def enable_checkpoints(spark: SparkSession) -> None:
    """Enable checkpointing in :func:`get_shared_dir` so iterative learners can truncate lineage."""
    shared_dir = get_shared_dir(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir)


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a directory on shared storage that is deleted when the scope or application ends."""
    scratch_dir = (
        Location(spark, get_shared_dir(spark)) / f"cashcycle-{uuid.uuid4().hex}"
    )
    scratch_dir.make_temporary_folder()
    _scoped_scratch_dirs.get([]).append(scratch_dir)
    return scratch_dir.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete scratch directories created in the block so they do not accumulate.

    Any data needed afterwards must be written elsewhere before the block exits.
    """
    scratch_dirs: list[Location] = []
    token = _scoped_scratch_dirs.set(scratch_dirs)
    try:
        yield
    finally:
        _scoped_scratch_dirs.reset(token)
        for scratch_dir in scratch_dirs:
            scratch_dir.remove_temporary_folder()


def materialize(rows: DataFrame, wide: bool = False) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and read it back, truncating the lineage.

    Unlike a cache, the table survives executor loss. Downstream steps benefit from column pruning
    and accurate size statistics for join planning. Set ``wide`` for a table that has, or is
    derived from, many columns to apply :func:`with_wide_table_settings`.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_dir(spark)}/rows"
    (with_wide_table_settings(rows) if wide else rows).write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scheduler_pool(spark: SparkSession, name: str) -> Iterator[None]:
    """Run this thread's jobs in the named pool. Only takes effect with the FAIR scheduler."""
    context = spark.sparkContext
    key = "spark.scheduler.pool"
    previous = context.getLocalProperty(key)
    context.setLocalProperty(key, name)
    try:
        yield
    finally:
        context.setLocalProperty(key, previous)


@contextmanager
def reserved_cache(spark: SparkSession, n_bytes: int) -> Iterator[None]:
    """Reserve ``n_bytes`` of executor cache, blocking until other threads leave enough capacity.

    A request that exceeds the total capacity proceeds once there are no other reservations.
    """

    def can_reserve() -> bool:
        return not _reserved or sum(
            _reserved
        ) + n_bytes <= _RESERVABLE_FRACTION * cache_bytes(spark)

    with _reservation_condition:
        _reservation_condition.wait_for(can_reserve)
        _reserved.append(n_bytes)
    try:
        yield
    finally:
        with _reservation_condition:
            _reserved.remove(n_bytes)
            _reservation_condition.notify_all()


def run_concurrently(spark: SparkSession, *tasks: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        inherit_properties = inheritable_thread_target(spark)
        futures = [
            pool.submit(copy_context().run, inherit_properties(task)) for task in tasks
        ]
        return [future.result() for future in futures]


def run_concurrently_by_name(
    spark: SparkSession, tasks: Mapping[Name, Callable[[], Result]]
) -> dict[Name, Result]:
    """Run named tasks with :func:`run_concurrently` and return their results keyed by name."""
    return dict(zip(tasks, run_concurrently(spark, *tasks.values())))
