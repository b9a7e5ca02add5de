"""Entity resolution for customer ids that likely belong to the same person."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, lower

from gridmart.operators.components import with_connected_components
from gridmart.operators.joins import lookup_join
from gridmart.operators.similarity import build_single_edit_edges
from gridmart.plans.feeds import get_latest_records
from gridmart.schema import CUSTOMERS, LOCATION_COLUMNS
from gridmart.sources.tables import read_feed
from gridmart.workspace import checkpoint


def cluster_customers_by_name(customers: DataFrame) -> DataFrame:
    """Cluster each location's customers by transitively linking normalized names one edit apart.

    Identical names are first merged into one node, so common names cost no more than rare ones.
    """
    match_cols = [*LOCATION_COLUMNS, "name"]
    customer_names = checkpoint(
        get_latest_records(customers, CUSTOMERS).select(
            CUSTOMERS.id, *LOCATION_COLUMNS, lower("nome_cliente").alias("name")
        )
    )
    is_linkable = (
        (col("name") != "") & (col("cidade") != "") & col("estado").isNotNull()
    )
    nodes = checkpoint(
        customer_names.filter(is_linkable)
        .groupBy(*match_cols)
        .agg(F.min(CUSTOMERS.id).alias("node"), count("*").alias("n_ids"))
    )
    components = with_connected_components(
        nodes, build_single_edit_edges(nodes, LOCATION_COLUMNS, "name")
    )
    sizes = components.groupBy("component").agg(F.sum("n_ids").alias("group_size"))
    clusters = lookup_join(components, sizes, ["component"], spread_by=["node"])
    return lookup_join(
        customer_names, clusters, match_cols, spread_by=[CUSTOMERS.id]
    ).select(
        CUSTOMERS.id,
        coalesce("component", CUSTOMERS.id).alias("master_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )


def link_duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link duplicate customers that exact-match deduplication misses."""
    return cluster_customers_by_name(read_feed(spark, data_dir, CUSTOMERS))
