"""Extract the main text of web pages from the content slot of each host's template."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8, spark_partition_id

from gridmart.llm.batches import map_slices
from gridmart.llm.corpus import text_or_empty, url_host
from gridmart.llm.html_blocks import Page
from gridmart.llm.html_slots import ContentOutline
from gridmart.llm.html_templates import infer_templates, with_layout
from gridmart.operators.joins import lookup_join
from gridmart.workspace import materialize


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url`` and the article ``text`` extracted from each row's full ``html``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines in document order. Null or empty HTML yields an empty string. If a page has no
    host, or its host has too few distinct pages to infer a template, extraction falls back to the
    page's own markup. Duplicate rows are preserved but are not enough to establish a template.
    Other columns are ignored. Empty input produces empty output.
    """
    normalized = pages.select(
        col("page_id").cast("long"),
        make_valid_utf8("url").alias("url"),
        url_host().alias("host"),
        text_or_empty("html").alias("html"),
    )
    templates = materialize(infer_templates(normalized))
    salt_cols = ["page_id", spark_partition_id()]
    joined = lookup_join(
        with_layout(normalized), templates, ["host", "layout"], spread_by=salt_cols
    )
    return map_slices(
        joined, "html", _extract_batch, "page_id bigint, url string, text string"
    )


def _extract_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    template_cache: dict[tuple[str, int], tuple[dict, set]] = {}
    texts = []
    layout_keys = zip(batch["host"].to_pylist(), batch["layout"].to_pylist())
    for layout_key, html, template in zip(
        layout_keys, batch["html"], batch["template"]
    ):
        if layout_key not in template_cache:
            paths, data_chars, text_hashes = (
                template.as_py().values() if template.is_valid else [()] * 3
            )
            template_cache[layout_key] = dict(zip(paths, data_chars)), set(text_hashes)
        data_chars, fixed_texts = template_cache[layout_key]
        blocks = ContentOutline(Page(html.as_py()), fixed_texts).article(data_chars)
        texts.append("\n".join(block.text for block in blocks))
    return batch.select(["page_id", "url"]).append_column(
        "text", pa.array(texts, pa.string())
    )
