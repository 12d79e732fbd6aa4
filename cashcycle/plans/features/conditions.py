"""Parse payment and delivery terms, which are low-cardinality strings shared by many orders."""

from pyspark.sql import DataFrame

from cashcycle.operators.joins import apply_per_distinct_value
from cashcycle.plans.features.incoterms import with_incoterms
from cashcycle.plans.features.terms import with_payment_terms


def with_commercial_terms(
    orders: DataFrame, terms_source: DataFrame | None = None
) -> DataFrame:
    """Add the payment-term and Incoterm columns, parsing each distinct value once.

    If ``orders`` is expensive to compute, pass its upstream table as ``terms_source`` to read the
    distinct values from there instead.
    """
    source_df = orders if terms_source is None else terms_source
    with_terms = apply_per_distinct_value(
        orders, "terms_of_payment", with_payment_terms, source_df
    )
    return apply_per_distinct_value(with_terms, "incoterms", with_incoterms, source_df)
