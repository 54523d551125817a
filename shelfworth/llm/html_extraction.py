"""Extract the main text of web pages by removing each site's template.

Each page is parsed once into text blocks with the hashes of their element subtrees. Spark counts the hashes per
host, and subtrees that recur across the host's pages are removed. This works without semantic markup, but requires
several pages per host and misses boilerplate that differs on every page, such as reader comments. Elements whose
markup identifies them as boilerplate are therefore removed as well.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_join,
    arrays_zip,
    col,
    inline,
    lit,
    lower,
    regexp_extract,
    size,
    when,
    xxhash64,
)

from shelfworth.llm.frames import whole_text, with_text_metrics
from shelfworth.llm.hosts import (
    host_key,
    is_recurring,
    find_recurring_parts,
    with_recurring_parts,
)
from shelfworth.llm.html_blocks import page_blocks
from shelfworth.sources.scratch import materialize

_BLOCKS_SCHEMA = "blocks array<struct<text: string, part: long, central: boolean>>"


def extract_main_text(
    pages: DataFrame,
    *,
    min_pages: int = 3,
    max_share: float = 0.02,
    central_pages: int = 8,
    central_share: float = 0.8,
) -> DataFrame:
    """Extract the main text of each ``(page_id, url, html)`` row as ``(page_id, url, text, n_template_blocks)``.

    A subtree is part of the template if it appears on at least ``min_pages`` of its host's pages and on more than
    ``max_share`` of them. Articles quote and repeat each other, so a subtree in a page's main content must meet
    ``central_pages`` and ``central_share``. The remaining blocks are decoded, whitespace-normalized and joined with
    blank lines.

    Pages are deduplicated by content before counting, so copies of an article never make it a template. Every input
    row is returned, including duplicates. A subtree whose share equals the threshold is kept. Null or empty HTML
    yields an empty string, and there is no limit on page length or nesting depth. Pages whose URL is null or has no
    host are filtered by markup alone. Other columns are ignored.
    """
    parsed = with_text_metrics(
        pages, "parsed", _extract_blocks, _BLOCKS_SCHEMA, whole_text("html")
    )
    text_hash = xxhash64("parsed.blocks.text").alias("content")
    blocks = materialize(
        parsed.select(
            "page_id",
            "url",
            _host_key_from_url("url").alias("host"),
            "parsed.blocks",
            text_hash,
        )
    )

    subtrees = array_distinct(
        arrays_zip(*(col("blocks")[name].alias(name) for name in ("part", "central")))
    )
    distinct_pages = (
        blocks.filter("host IS NOT NULL")
        .groupBy("host", "content")
        .agg(F.min(subtrees).alias("subtrees"))
    )
    parts = distinct_pages.select("host", inline(array_append("subtrees", lit(None))))
    central_rule = (col("pages") >= central_pages) & (col("share") > central_share)
    hosts = find_recurring_parts(
        parts,
        min_pages,
        when(col("central"), central_rule).otherwise(col("share") > max_share),
    )

    n_template_blocks = (
        (size("blocks") - size("own")).cast("long").alias("n_template_blocks")
    )
    return (
        with_recurring_parts(blocks, col("host"), hosts, "template")
        .withColumn(
            "own",
            F.filter("blocks", lambda block: ~is_recurring("template", block.part)),
        )
        .select(
            "page_id",
            "url",
            array_join("own.text", "\n\n").alias("text"),
            n_template_blocks,
        )
    )


def _extract_blocks(column: pa.Array) -> dict:
    """Parse each page into blocks. Main-content subtrees get a distinct hash because different thresholds apply."""
    pages = map(page_blocks, column.to_pylist())
    return {
        "blocks": [
            [(text, subtree ^ central, central) for text, subtree, central in page]
            for page in pages
        ]
    }


def _host_key_from_url(url: str) -> Column:
    host = lower(
        regexp_extract(
            url,
            r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]+)",
            1,
        )
    )
    return when(host != "", host_key(host))
