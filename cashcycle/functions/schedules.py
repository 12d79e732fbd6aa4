"""Invoice counts and positions within a predicted schedule."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, log1p, rint, try_divide, when

from cashcycle.functions.bins import SEQUENCE_BUCKET

# Maximum number of invoices predicted per order.
MAX_SCHEDULE_LENGTH = 8


def rounded_count(raw: Column) -> Column:
    """Clip a predicted invoice count to ``[0, MAX_SCHEDULE_LENGTH]`` and round half to even."""
    clipped = (
        when(raw < 0, 0)
        .when(raw > MAX_SCHEDULE_LENGTH, MAX_SCHEDULE_LENGTH)
        .otherwise(raw)
    )
    return rint(clipped).cast("int")


def explode_schedule_positions(count: Column) -> Column:
    """Generate one row per position from 1 to ``count``, or no rows if it is 0 or null."""
    return explode(when(count > 0, F.sequence(lit(1), count)))


def sequence_features(count_column: str | None = None) -> dict[str, Column]:
    """Build ``invoice_sequence`` features, including ones based on a predicted count if given."""
    sequence = col("invoice_sequence")
    features = {
        "sequence_log": log1p(sequence),
        "sequence_bucket": SEQUENCE_BUCKET.label("invoice_sequence"),
        "is_first": sequence == 1,
    }
    if count_column:
        count = col(count_column)
        features |= {
            "count_log": log1p(count),
            "sequence_fraction": try_divide(sequence, count),
            "n_remaining": count - sequence,
            "is_last": sequence == count,
        }
    return features
