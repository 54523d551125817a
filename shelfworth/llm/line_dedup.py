"""Remove boilerplate lines based on their document frequency within each host.

A line that appears on a large fraction of a host's pages is typically a menu, byline or legal notice. The
same line may be real content on another host, so frequencies are computed per host.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    array_union,
    btrim,
    coalesce,
    col,
    exists,
    explode_outer,
    lit,
    split,
    transform,
    when,
    xxhash64,
)

from shelfworth.llm.frames import unique_column_name, let
from shelfworth.llm.hosts import (
    host_key,
    is_recurring,
    find_recurring_parts,
    with_recurring_parts,
)

_WHITE_SPACE = " \t\r\x0b\x0c"


def remove_boilerplate_lines(
    docs: DataFrame,
    host: Column | str = "source",
    *,
    max_share: float = 0.01,
    min_pages: int = 5,
    spare_whole_pages: bool = False,
) -> DataFrame:
    """Remove per-host boilerplate lines from ``text`` and add ``n_lines`` and ``n_lines_removed``.

    A line is boilerplate if the fraction of the host's pages containing it exceeds ``max_share``. It must also
    appear on at least ``min_pages`` pages, since every line has a high frequency on a small host. Text is split on
    line feeds, and lines are compared after trimming whitespace. The remaining lines keep their order.

    A page containing only boilerplate becomes empty, as does every copy of a heavily duplicated page. Set
    ``spare_whole_pages`` to leave such pages unchanged, so that downstream deduplication can keep one copy.

    Each input row is one page and produces one output row. Duplicate rows are counted separately, while a line
    repeated within a page counts once. Blank lines and lines at exactly ``max_share`` are kept. Rows without a
    host are grouped as one host. Null and empty texts are unchanged, and text is never truncated. Other columns
    pass through unless their names collide with an output column.

    Only line hashes are shuffled for counting, and only built-in Spark functions are used.
    """
    lines = split("text", "\n")
    distinct_hashes = array_union(transform(lines, _line_key), array(lit(None)))
    line_hashes = docs.select(
        host_key(host).alias("host"), explode_outer(distinct_hashes).alias("part")
    )
    boilerplate_by_host = find_recurring_parts(
        line_hashes, min_pages, col("share") > max_share
    )

    boilerplate_col = unique_column_name(docs, "boilerplate")
    content_col = unique_column_name(docs, "kept_lines")
    content = F.filter(
        lines,
        lambda line: ~let(
            _line_key(line), lambda key: is_recurring(boilerplate_col, key)
        ),
    )
    if spare_whole_pages:
        content = let(
            content,
            lambda filtered: when(exists(filtered, _is_non_blank), filtered).otherwise(
                lines
            ),
        )
    n_lines, n_kept = (
        coalesce(array_size(arr), lit(0)).cast("long")
        for arr in (lines, col(content_col))
    )
    return (
        with_recurring_parts(docs, host_key(host), boilerplate_by_host, boilerplate_col)
        .withColumn(content_col, content)
        .withColumns(
            {
                "text": array_join(content_col, "\n"),
                "n_lines": n_lines,
                "n_lines_removed": n_lines - n_kept,
            }
        )
        .drop(boilerplate_col, content_col)
    )


def _line_key(line: Column) -> Column:
    """Return the hash of the trimmed line, or null if the line is blank."""
    trimmed = btrim(line, lit(_WHITE_SPACE))
    return when(trimmed != "", xxhash64(trimmed))


def _is_non_blank(line: Column) -> Column:
    return _line_key(line).isNotNull()
