"""Infer each host's page templates from token equivalence classes.

A token is a block element in a given role, or a text block within one. Its occurrence vector holds
its count on each of the host's pages. Tokens generated by the same template fragment have identical
vectors, so frequent, properly nested equivalence classes form the template and everything else is
data (Arasu and Garcia-Molina, "Extracting Structured Data from Web Pages", 2003).

Vectors are compared by a sum of hashes, which allows partial aggregation before the shuffle, and
class nesting is resolved with joins. Tokens are only collected per class and per layout (the set of
elements on a page), so each group is roughly the size of one page, regardless of how many pages and
layouts the host has.
"""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    collect_list,
    collect_set,
    explode,
    flatten,
    get,
    inline,
    lit,
    shiftright,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from gridmart.llm.batches import map_slices
from gridmart.llm.html_blocks import Page, PageStructure, token_hash
from gridmart.llm.html_slots import ContentOutline
from gridmart.operators.joins import lookup_join
from gridmart.workspace import materialize

MIN_PAGES = 3
# Text can also repeat across articles, so it needs more support than elements to count as template.
MANY_PAGES = 8
LARGE_CLASS_ELEMENTS = 3

_ROOT = 0
_CLASS_KEY = ["host", "vector"]
_ELEMENT_KEY = ["host", "token"]
_TOKEN_COLUMNS = ("token", "parent", "is_text", "n", "chars", "content")


def infer_templates(pages: DataFrame) -> DataFrame:
    """Infer a ``template`` for each ``host`` and ``layout``.

    ``pages`` must have ``host`` and non-null ``html`` columns. A host needs at least ``MIN_PAGES``
    pages, not all identical. A template contains its element ``paths``, the average ``data_chars``
    per page in each element's subtree, and its ``fixed_texts``. Statistics are computed across the
    whole host, so even a layout with a single page gets a template.
    """
    token_stats = materialize(_count_tokens(pages))
    classes = _filter_valid_classes(
        _build_equivalence_classes(token_stats.filter("paths IS NULL").drop("paths"))
    )
    elements = _subtract_template_chars(classes)
    layouts = token_stats.select(
        "host", col("token").alias("layout"), explode("paths").alias("token")
    )
    slot = struct("token", (col("chars") / col("support")).alias("data_chars"))
    class_slots = (
        lookup_join(layouts, elements, _ELEMENT_KEY, spread_by=["layout"])
        .dropna(subset="vector")
        .groupBy(*_CLASS_KEY, "layout")
        .agg(collect_list(slot).alias("slots"))
    )
    fixed_texts = classes.select(*_CLASS_KEY, col("texts.token").alias("texts"))
    slots = flatten(collect_list("slots"))
    template = struct(
        slots["token"].alias("paths"),
        slots["data_chars"].alias("data_chars"),
        flatten(collect_list("texts")).alias("fixed_texts"),
    )
    return (
        lookup_join(class_slots, fixed_texts, _CLASS_KEY, spread_by=["layout"])
        .groupBy("host", "layout")
        .agg(template.alias("template"))
    )


def with_layout(pages: DataFrame) -> DataFrame:
    """Add ``layout``, the template join key computed from each page's non-null ``html``."""

    def add_layout(batch: pa.RecordBatch) -> pa.RecordBatch:
        layouts = [
            _compute_layout(PageStructure(html.as_py()))[0] for html in batch["html"]
        ]
        return batch.append_column("layout", pa.array(layouts, pa.int64()))

    return map_slices(
        pages, "html", add_layout, f"{pages.schema.toDDL()}, layout bigint"
    )


def _count_tokens(pages: DataFrame) -> DataFrame:
    """Return each host's frequent tokens with their vectors and layouts with their ``paths``."""
    token_fields = (f"{name} bigint" for name in _TOKEN_COLUMNS)
    schema = ", ".join(["host string", *token_fields, "paths array<bigint>"])
    entry_hash = xxhash64("content", "n")
    vector = xxhash64(
        F.sum(shiftright(entry_hash, 36)), bit_xor(entry_hash), F.sum("n")
    )
    is_frequent = (col("support") >= MIN_PAGES) & col("pages_differ")
    return (
        map_slices(
            pages.select("host", "html").filter("host != ''"), "html", _tokenize, schema
        )
        .groupBy("host", "token", "parent", "is_text", "paths")
        .agg(
            F.count("*").alias("support"),
            vector.alias("vector"),
            F.sum("chars").alias("chars"),
            (F.min("content") < F.max("content")).alias("pages_differ"),
        )
        .filter(is_frequent | col("paths").isNotNull())
    )


def _build_equivalence_classes(tokens: DataFrame) -> DataFrame:
    """Group tokens into equivalence classes by occurrence vector.

    A class is kept if its outermost ``elements`` share a single parent class (``around``). The root
    class is its own parent. Classes with no elements are dropped, because text repeated on only
    some pages is shared data. A class has fixed ``texts`` if it occurs on at least half the pages
    or forms a complete layout. At low support, a text only counts as fixed if it appears in every
    occurrence of its element.
    """
    vector = col("vector")
    support = col("support")
    is_text = col("is_text") == 1
    parents = tokens.filter(~is_text).selectExpr(
        "host", "token AS parent", "vector AS around"
    )
    roots = tokens.filter(col("token") == _ROOT)
    roots = roots.selectExpr("host", "vector AS root", "support AS n_pages")
    member = struct("token", "parent", "chars")
    is_fixed_candidate = is_text & ((support >= MANY_PAGES) | (col("around") == vector))
    is_outermost = ~is_text & (col("around") != vector)
    classes = (
        lookup_join(tokens, parents, ["host", "parent"], spread_by=["token"])
        .groupBy(*_CLASS_KEY)
        .agg(
            F.max("support").alias("support"),
            collect_list(when(~is_text, member)).alias("elements"),
            collect_list(when(is_fixed_candidate, member)).alias("texts"),
            collect_set(when(is_outermost, col("around"))).alias("around"),
        )
        .filter(size("elements") > 0)
    )
    is_root = vector == col("root")
    is_layout = (support >= MANY_PAGES) & (size("elements") >= LARGE_CLASS_ELEMENTS)
    parent_class = when(is_root, vector).otherwise(get("around", 0)).alias("around")
    fixed_texts = when(is_layout | (2 * support >= col("n_pages")), col("texts")).alias(
        "texts"
    )
    return (
        lookup_join(classes, roots, ["host"], spread_by=["vector"], key_source=parents)
        .filter(is_root | (size("around") == 1))
        .select(*_CLASS_KEY, "root", parent_class, "support", "elements", fixed_texts)
    )


def _filter_valid_classes(classes: DataFrame) -> DataFrame:
    """Keep classes whose ancestor chain reaches the root class, using pointer doubling."""
    classes = materialize(classes)
    while not classes.filter("around != root").isEmpty():
        ancestors = classes.selectExpr("host", "vector AS around", "around AS beyond")
        joined = lookup_join(
            classes, ancestors, ["host", "around"], spread_by=["vector"]
        )
        joined = joined.dropna(subset="beyond").drop("around")
        classes = materialize(joined.withColumnRenamed("beyond", "around"))
    return classes


def _subtract_template_chars(classes: DataFrame) -> DataFrame:
    """Return the classes' elements, with fixed text subtracted from each subtree's ``chars``.

    Fixed character counts propagate to ancestors by pointer doubling, so the number of passes is
    logarithmic in the depth of the page.
    """

    def propagate_fixed_chars(sources: DataFrame, targets: DataFrame) -> DataFrame:
        parent_totals = (
            sources.filter("fixed > 0").groupBy("host", "parent").agg(F.sum("fixed"))
        )
        with_totals = targets.join(
            parent_totals.toDF(*_ELEMENT_KEY, "more"), _ELEMENT_KEY, "left"
        )
        fixed_chars = col("fixed") + zeroifnull("more")
        return materialize(with_totals.withColumn("fixed", fixed_chars).drop("more"))

    fixed_texts = classes.select("host", inline("texts")).withColumnRenamed(
        "chars", "fixed"
    )
    elements = classes.select(
        *_CLASS_KEY, "support", inline("elements"), lit(0).alias("fixed")
    )
    elements = propagate_fixed_chars(fixed_texts, elements)
    while not elements.filter("fixed > 0 AND parent >= 0").isEmpty():
        ancestors = elements.selectExpr("host", "token AS parent", "parent AS beyond")
        joined = lookup_join(
            elements, ancestors, ["host", "parent"], spread_by=["token"]
        )
        elements = propagate_fixed_chars(
            elements, joined.drop("parent").withColumnRenamed("beyond", "parent")
        )
    return elements.selectExpr(
        *_ELEMENT_KEY, "vector", "support", "chars - fixed AS chars"
    )


def _compute_layout(page: Page) -> tuple[int, list[int]]:
    """Return the page's layout hash and its sorted, distinct element paths."""
    paths = sorted({element.path for element in page.elements})
    return token_hash(_ROOT, str(paths)), paths


def _tokenize(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Emit a row per page and token with its count, subtree prose length and page content hash.

    Each page also gets one row with the layout hash as its token. Only that row has ``paths``.
    """
    rows, layout_paths, page_indices = [], [], []
    for index, html in enumerate(batch["html"].to_pylist()):
        page = Page(html)
        outline, token_counts, char_counts = ContentOutline(page), Counter(), Counter()
        for element in page.elements:
            key = (element.path, element.parent.path if element.parent else -1, 0)
            token_counts[key] += 1
            char_counts[key] += outline.prose_chars[element]
        for element, text, link_chars in outline.blocks:
            key = (token_hash(element.path, text), element.path, 1)
            token_counts[key] += 1
            char_counts[key] += len(text) - link_chars
        content_hash = token_hash(
            _ROOT, "\n".join(block.text for block in outline.blocks)
        )
        layout_hash, paths = _compute_layout(page)
        rows += [
            (*key, count, char_counts[key], content_hash)
            for key, count in token_counts.items()
        ]
        rows.append((layout_hash, -1, 0, 1, 0, content_hash))
        layout_paths += [None] * len(token_counts) + [paths]
        page_indices += [index] * (len(token_counts) + 1)
    columns = (pa.array(column, pa.int64()) for column in zip(*rows))
    return pa.record_batch(
        [
            batch["host"].take(page_indices),
            *columns,
            pa.array(layout_paths, pa.list_(pa.int64())),
        ],
        ["host", *_TOKEN_COLUMNS, "paths"],
    )
