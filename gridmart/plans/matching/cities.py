"""Fuzzy matching of misspelled city names that normalization does not resolve."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, struct

from gridmart.operators.components import with_connected_components
from gridmart.operators.joins import lookup_join, union_all
from gridmart.operators.similarity import find_nearest_matches, build_single_edit_edges
from gridmart.plans.feeds import normalize_locations
from gridmart.schema import CUSTOMERS, INCIDENTS, LOCATION_COLUMNS
from gridmart.sources.tables import read_feed, read_feeds, read_legacy_locations
from gridmart.workspace import checkpoint


def _count_complete_locations(*dfs: DataFrame) -> DataFrame:
    """Count rows per normalized location, excluding locations missing a city or state."""
    locations = normalize_locations(
        union_all(df.select(*LOCATION_COLUMNS) for df in dfs)
    )
    counts = checkpoint(
        locations.groupBy(*LOCATION_COLUMNS).agg(count("*").alias("n_rows"))
    )
    return counts.filter((col("cidade") != "") & col("estado").isNotNull())


def build_spelling_clusters(*feeds: DataFrame) -> DataFrame:
    """Cluster each state's cities by single-edit links; the most frequent spelling is canonical."""
    # Nodes sort by descending frequency, so each component's label is its canonical spelling.
    node = struct((-col("n_rows")).alias("rarity"), *LOCATION_COLUMNS)
    nodes = _count_complete_locations(*feeds).withColumn("node", node)
    components = with_connected_components(
        nodes, build_single_edit_edges(nodes, ["estado"], "cidade")
    )
    sizes = components.groupBy("component").agg(count("*").alias("group_size"))
    return lookup_join(components, sizes, ["component"], spread_by=["cidade"]).select(
        *LOCATION_COLUMNS,
        "n_rows",
        col("component.cidade").alias("standard_cidade"),
        "group_size",
    )


def suggest_city_matches(
    legacy: DataFrame, incidents: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Return unmatched incident locations with their state's most similar legacy city, if any."""
    existing = _count_complete_locations(legacy)
    unmatched = _count_complete_locations(incidents).join(
        existing, list(LOCATION_COLUMNS), "left_anti"
    )
    matches = find_nearest_matches(unmatched, existing, ["estado"], "cidade", max_edits)
    return unmatched.join(matches, list(LOCATION_COLUMNS), "left").withColumnRenamed(
        "nearest", "suggestion"
    )


def cluster_city_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the spelling variants of each city in the feeds and suggest a canonical name."""
    return build_spelling_clusters(*read_feeds(spark, data_dir, CUSTOMERS, INCIDENTS))


def match_unknown_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest existing cities for possibly misspelled locations before they get new keys."""
    return suggest_city_matches(
        read_legacy_locations(spark, data_dir), read_feed(spark, data_dir, INCIDENTS)
    )
