"""Temporal train/test split that holds out the latest rows for testing."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    desc,
    lit,
    struct,
    unix_date,
    when,
)

from cashcycle.operators.ranking import with_rank

TRAIN, TEST = "train", "test"
TEST_SHARE = Decimal("0.2")

_NULL_DATE_SENTINEL = -(2**31)


def temporal_split(
    df: DataFrame,
    date_column: str,
    id_columns: Sequence[str],
    test_share: Decimal = TEST_SHARE,
) -> Column:
    """Label exactly the last ``ceil(n * test_share)`` rows ``test`` and the rest ``train``.

    Rows are ordered by date with nulls first, then by ``id_columns``, which must be unique and
    non-null. To avoid a global sort, daily counts locate the day on which the test set starts, only
    that day's rows are ranked, and the returned column compares each row with the first test row.
    """
    if not 0 < test_share <= 1:
        raise ValueError(
            f"The test share must be above 0 and at most 1, not {test_share}."
        )
    day = coalesce(unix_date(date_column), lit(_NULL_DATE_SENTINEL))

    # An unpartitioned window is safe here: its input has only one row per calendar day.
    latest_first = Window.orderBy(desc("day"))
    full_window = latest_first.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    n_test = ceil(F.sum("n_rows").over(full_window) * lit(test_share)).cast("long")
    boundary = (
        df.groupBy(day.alias("day"))
        .agg(count("*").alias("n_rows"))
        .withColumn("n_train", F.sum("n_rows").over(latest_first) - n_test)
        .filter((col("n_train") >= 0) & (col("n_train") < col("n_rows")))
        .first()
    )
    if boundary is None:
        return lit(TRAIN)

    boundary_day_ids = df.filter(day == boundary.day).select(*id_columns)
    first_test_row = (
        with_rank(boundary_day_ids, [], id_columns, n_rows=boundary.n_rows)
        .filter(col("rank") == boundary.n_train + 1)
        .first()
    )
    cutoff = struct(
        lit(boundary.day), *[lit(first_test_row[name]) for name in id_columns]
    )
    return when(struct(day, *id_columns) >= cutoff, TEST).otherwise(TRAIN)


def is_train() -> Column:
    """Return a predicate matching rows whose ``split`` is ``train``."""
    return col("split") == TRAIN


def is_test() -> Column:
    """Return a predicate matching rows whose ``split`` is ``test``."""
    return col("split") == TEST
