"""Allow and block lists for URLs, applied by a sort-merge range join.

Reversing the host turns ``blog.example.org/en/1`` into the key ``org.example.blog./en/1``, and all
keys that share a prefix form one interval. These intervals are either nested or disjoint, so a
sweep over the sorted keys and interval endpoints only needs a stack. The first sweep finds the rule
hosts that match each URL, and the second finds the matching rule paths for each of those hosts.
Neither side is broadcast, so the rule list can be as large as the crawl. Only built-in Spark
functions are used.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    element_at,
    explode,
    inline,
    last,
    length,
    lit,
    raise_error,
    reverse,
    sequence,
    size,
    spark_partition_id,
    split,
    stack,
    struct,
    substring,
    when,
)

from gridmart.functions.constants import typed_literal
from gridmart.llm.corpus import ascii_lower, url_host, url_path
from gridmart.llm.ranges import range_partition_id, compute_range_bounds
from gridmart.operators.joins import lookup_join, union_all
from gridmart.workspace import materialize

ALLOW, BLOCK = "allow", "block"
RANGE_BOUND_BYTES = 256

_CLOSE, _OPEN, _PROBE = range(3)
_UTF8_UPPER_BOUND = b"\xff"


def create_rules_df(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from a small list of (verdict, host, path) rules."""
    rows = [dict(zip(("verdict", "host", "path"), rule, strict=True)) for rule in rules]
    data_type = "array<struct<verdict: string, host: string, path: string>>"
    return spark.range(1, numPartitions=1).select(
        inline(typed_literal(rows, data_type))
    )


def evaluate_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add each ``url``'s ``host``, ``path``, best matching ``rule`` and ``verdict``.

    A rule has ``verdict``, ``host`` and ``path``. It matches that host and its subdomains if the
    URL's path starts with the rule's path. The longest rule takes precedence, then the longer host,
    then block over allow. A null rule path is treated as empty, and rules without a host or verdict
    are ignored.

    Unmatched URLs get a null rule and the ``default`` verdict. So do URLs that are null or have no
    ``://``, whose host and path are empty. Duplicate rows are preserved, as are all input columns
    except those replaced by the four new ones. Empty input returns an empty DataFrame.
    """
    added_cols = ["host", "path", "rule", "verdict"]
    parsed = pages.select(
        struct("*").alias("row"), url_host().alias("host"), url_path().alias("path")
    )
    best_rules = _find_best_matching_rules(
        materialize(parsed.select("host", "path").distinct()), _normalize_rules(rules)
    )
    salt_cols = [spark_partition_id()]
    evaluated = lookup_join(
        parsed, best_rules, ["host", "path"], spread_by=salt_cols
    ).fillna(default, "verdict")
    passthrough_cols = [
        col("row")[name].alias(name)
        for name in pages.columns
        if name.lower() not in added_cols
    ]
    return evaluated.select(*passthrough_cols, *added_cols)


def with_matching_prefixes(probes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Add a ``stack`` of entries for all prefixes of each probe's binary ``key``, shortest first.

    ``prefixes`` has one row per binary ``prefix``, with a non-null ``entry``. Keys are
    range-partitioned and the ranges are swept in parallel. Each prefix interval is replicated to
    every range it overlaps.
    """
    bounds = compute_range_bounds(
        probes.select("key").union(prefixes.select("prefix")),
        substring("key", 1, RANGE_BOUND_BYTES),
    )
    prefix_end = concat("prefix", lit(_UTF8_UPPER_BOUND))
    range_ids = sequence(
        range_partition_id(col("prefix"), bounds),
        range_partition_id(prefix_end, bounds),
    )
    endpoints = stack(lit(2), "prefix", lit(_OPEN), prefix_end, lit(_CLOSE)).alias(
        "key", "event"
    )
    interval_events = prefixes.withColumn("range", explode(range_ids)).select(
        "range", "entry", endpoints
    )
    probe_events = probes.withColumns(
        {"range": range_partition_id(col("key"), bounds), "event": lit(_PROBE)}
    )

    sweep_window = Window.partitionBy("range").orderBy("key", "event")
    sweep_window = sweep_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    is_open = col("event") == _OPEN
    depth = F.sum(when(is_open, 1).when(col("event") == _CLOSE, -1).otherwise(0)).over(
        sweep_window
    )
    max_depth = (
        interval_events.select(depth.alias("depth")).agg(F.max("depth")).first()[0] or 1
    )
    # Each stack level holds the entry most recently pushed at that depth.
    levels = [
        last(when(is_open & (col("depth") == level), col("entry")), True).over(
            sweep_window
        )
        for level in range(1, max_depth + 1)
    ]
    return (
        union_all([probe_events, interval_events])
        .withColumn("depth", depth.cast("int"))
        .withColumn("stack", F.slice(array(*levels), 1, col("depth")))
        .filter(col("event") == _PROBE)
        .select(*probes.columns, "stack")
    )


def _build_prefix_key(host: Column | str, path: Column | str) -> Column:
    """Build a binary sort key from the reversed host and the path.

    The dot after the last label prevents a partial label match, so a rule for ``example.org``
    applies only to that host and its subdomains.
    """
    labels = reverse(split(host, r"\."))
    return concat(array_join(labels, "."), lit("."), path).cast("binary")


def _normalize_rules(rules: DataFrame) -> DataFrame:
    verdict = when(col("verdict").isin(ALLOW, BLOCK), col("verdict")).otherwise(
        raise_error(concat(lit("A rule must allow or block, not "), "verdict"))
    )
    host = ascii_lower(col("host"))
    path = coalesce("path", lit(""))
    return materialize(
        rules.filter((col("host") != "") & col("verdict").isNotNull())
        .groupBy(host.alias("host"), path.alias("path"))
        .agg(F.max(verdict).alias("verdict"))
    )


def _find_best_matching_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    host_prefixes = rules.select(
        _build_prefix_key("host", lit("")).alias("prefix"), col("host").alias("entry")
    )
    host_matches = with_matching_prefixes(
        urls.withColumn("key", _build_prefix_key("host", "path")),
        host_prefixes.distinct(),
    )
    host_matches = materialize(
        host_matches.select("host", "path", explode("stack").alias("above"))
    )

    # Hosts never contain a slash, so this delimiter separates a host's paths from its subdomains'.
    delimited_path = concat(lit("/"), "path")
    rule = concat("host", "path")
    precedence = struct(length(rule), length("host"), rule.alias("rule"), "verdict")
    path_prefixes = rules.select(
        _build_prefix_key("host", delimited_path).alias("prefix"),
        precedence.alias("entry"),
    )
    path_matches = with_matching_prefixes(
        host_matches.withColumn("key", _build_prefix_key("above", delimited_path)),
        path_prefixes,
    )
    return (
        path_matches.filter(size("stack") > 0)
        .groupBy("host", "path")
        .agg(F.max(element_at("stack", -1)).alias("winner"))
        .select("host", "path", "winner.rule", "winner.verdict")
    )
