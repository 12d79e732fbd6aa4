"""Group orders that are linked by collective invoices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from cashcycle.operators.components import connected_components
from cashcycle.operators.joins import salted_lookup_join
from cashcycle.operators.reshaping import union_all
from cashcycle.runtime import materialize
from cashcycle.sources.book import read_invoices
from cashcycle.sources.schemas import ORDER_ID


def group_linked_orders(invoices: DataFrame) -> DataFrame:
    """Group orders into connected components based on shared invoice numbers.

    Orders that share a number are linked to the smallest order id (the hub) rather than pairwise,
    so each order adds only one edge. Only linked orders enter the connected components iteration.
    """
    invoice_numbers = invoices.groupBy("invoice_num").agg(
        F.min(ORDER_ID).alias("hub"), count("*").alias("n_uses")
    )
    shared_numbers = invoice_numbers.filter(col("n_uses") > 1)
    shared_invoices = salted_lookup_join(
        invoices, shared_numbers, ["invoice_num"], [ORDER_ID], "inner"
    )
    edges = materialize(
        shared_invoices.filter(col(ORDER_ID) != col("hub"))
        .select(ORDER_ID, "hub")
        .toDF("left", "right")
    )

    # Subtract one per edge to avoid double-counting an invoice number already counted at its hub.
    order_records = union_all(
        [
            invoices.select(ORDER_ID, lit(1).alias("n_numbers")),
            edges.select(col("left").alias(ORDER_ID), lit(-1).alias("n_numbers")),
            connected_components(edges).withColumnRenamed("node", ORDER_ID),
        ]
    )
    orders = materialize(
        order_records.groupBy(ORDER_ID).agg(
            coalesce(F.max("component"), ORDER_ID).alias("component"),
            F.sum("n_numbers").alias("n_numbers"),
        )
    )
    groups = orders.groupBy("component").agg(
        F.min(ORDER_ID).alias("group_id"),
        count("*").alias("n_orders"),
        F.sum("n_numbers").alias("n_invoice_numbers"),
    )
    return salted_lookup_join(orders, groups, ["component"], [ORDER_ID]).drop(
        "component", "n_numbers"
    )


def linked_order_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's group id (the smallest order id in the group) and group size."""
    return group_linked_orders(read_invoices(spark, data_dir))
