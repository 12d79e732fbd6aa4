"""Registry of the package's queries, keyed by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from cashcycle import plans, streaming
from cashcycle.sources.snapshots import Snapshot, publish

Query = Callable[[SparkSession, str], DataFrame]


@cache
def all_queries() -> dict[str, Query]:
    """Discover the public ``(spark, data_dir)`` functions in ``plans`` and ``streaming``."""
    queries = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            queries |= inspect.getmembers(
                importlib.import_module(module_info.name), _is_query
            )
    return dict(sorted(queries.items()))


def run_query(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    name: str,
    file_format: str = "csv",
    model: str | None = None,
) -> Snapshot:
    """Run a query and publish its result as a table with the same name.

    For queries that analyse a single payment-delay model, ``model`` selects which one.
    """
    options = {"model": model} if model else {}
    with publish(spark, output_dir) as snapshot:
        snapshot.write(
            name, all_queries()[name](spark, input_dir, **options), file_format
        )
    return snapshot


def _is_query(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    return list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
