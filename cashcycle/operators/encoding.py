"""Exact median imputation and ordinal encoding for columns of any cardinality."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, lit, posexplode, when

from cashcycle.functions.text import or_missing
from cashcycle.operators.code_tables import CodeTable
from cashcycle.operators.medians import table_medians
from cashcycle.operators.ranking import with_rank
from cashcycle.runtime import run_concurrently, materialize

UNSEEN_CODE = -1


@dataclass(frozen=True)
class OrdinalEncoding:
    """Medians and category codes fitted on training data.

    The codes are stored in a lookup table and applied with joins, since the cardinality of columns
    such as client grows with the data.
    """

    medians: dict[str, float | None]
    codes: CodeTable

    @classmethod
    def fit(
        cls,
        training: DataFrame,
        numeric_cols: Sequence[str],
        categorical_cols: Sequence[str],
    ) -> OrdinalEncoding:
        """Fit medians and zero-based codes in sorted category order; null is ``__MISSING__``."""
        medians, codes = run_concurrently(
            training.sparkSession,
            partial(table_medians, training, numeric_cols),
            partial(_fit_category_codes, training, categorical_cols),
        )
        return cls(medians, codes)

    def transform(self, df: DataFrame, ids: Sequence[str]) -> DataFrame:
        """Impute numeric nulls and add ``<column>_code``, which is -1 for an unseen category.

        Skewed categories are salted by ``ids``.
        """
        fill_values = self.medians | {
            f"{name}_code": UNSEEN_CODE for name in self.codes.columns
        }
        imputed_cols = {
            name: coalesce(name, lit(value)) for name, value in fill_values.items()
        }
        return self.codes.attach(df, ids).withColumns(imputed_cols)


def _fit_category_codes(training: DataFrame, columns: Sequence[str]) -> CodeTable:
    exploded = posexplode(array(*map(or_missing, columns)).cast("array<string>"))
    categories = materialize(
        training.select(exploded.alias("position", "category")).distinct()
    )
    # Null gets the same code as the missing-value placeholder.
    category = col("category")
    null = lit(None).cast("string")
    missing_variants = when(category == or_missing(null), array(category, null))
    entries = with_rank(categories, ["position"], ["category"]).select(
        "position",
        explode(missing_variants.otherwise(array(category))).alias("category"),
        (col("rank") - 1).cast("int").alias("code"),
    )
    return CodeTable.store(entries, columns)
