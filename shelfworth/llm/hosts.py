"""Find the parts that recur across a host's pages and join them back to every page of that host."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    lit,
    log2,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from shelfworth.llm import frames
from shelfworth.sources.scratch import materialize

# To limit skew, large hosts are salted so that no join key holds more than 1 / _SHARES of all pages.
_SHARES = 4096


def host_key(host: Column | str) -> Column:
    """Hash a host to a fixed-width join key. Null is treated as a separate host."""
    return xxhash64(host)


def find_recurring_parts(
    parts: DataFrame, min_pages: int, condition: Column
) -> DataFrame:
    """Return a materialized table of each ``host``, its page count ``host_pages`` and its sorted ``recurring`` parts.

    ``parts`` has one ``(host, part)`` row per distinct part of each page, plus one row with a null part to count
    the page itself; any other columns describe the part. A part is recurring if it appears on at least ``min_pages``
    pages and satisfies ``condition``, which may reference those columns, ``pages`` (the part's page count) and
    ``share`` (its fraction of the host's pages).

    Counts are partially aggregated before the shuffle, so large hosts and common parts do not cause skew. If
    ``condition`` requires a share above r, a host has at most (mean parts per page) / r recurring parts.
    """
    is_total = col("part").isNull()
    all_counts = parts.groupBy(*parts.columns).agg(count("*").alias("pages"))
    frequent_counts = materialize(all_counts.filter(col("pages") >= min_pages))
    host_totals = frequent_counts.filter(is_total).select(
        "host", col("pages").alias("host_pages")
    )
    return materialize(
        frequent_counts.filter(~is_total)
        .join(frames.broadcast_if_small(host_totals), "host")
        .withColumn("share", col("pages") / col("host_pages"))
        .filter(condition)
        .groupBy("host", "host_pages")
        .agg(sort_array(collect_list("part")).alias("recurring"))
    )


def with_recurring_parts(
    pages: DataFrame, host: Column, hosts: DataFrame, name: str
) -> DataFrame:
    """Add a column ``name`` with the recurring parts from ``hosts``, joined on each page's ``host`` key.

    Uses a broadcast join if the part lists are small, and otherwise a shuffle join with large hosts salted. Fewer
    than ``_SHARES`` hosts can be large, which bounds the size of the broadcast table of salt counts.
    """
    total_parts, total_pages = hosts.agg(
        F.sum(size("recurring")), F.sum("host_pages")
    ).first()
    keyed = pages.select(struct("*").alias("page"), host.alias("host"))
    if (total_parts or 0) <= frames.BROADCAST_VALUES:
        joined = keyed.join(broadcast(hosts), "host", "left")
    else:
        hosts = hosts.withColumn(
            "salts", ceil(col("host_pages") * _SHARES / total_pages)
        )
        large_hosts = broadcast(hosts.filter("salts > 1").select("host", "salts"))
        hash_cols = [
            col("page")[column]
            for column, dtype in pages.dtypes
            if dtype in ("string", "int", "bigint")
        ]
        salt = pmod(xxhash64("host", *hash_cols), coalesce("salts", lit(1)))
        salted = hosts.withColumn("salt", explode(sequence(lit(0), col("salts") - 1)))
        joined = (
            keyed.join(large_hosts, "host", "left")
            .withColumn("salt", salt)
            .join(salted, ["host", "salt"], "left")
        )
    return joined.select(
        "page.*", coalesce("recurring", array().cast("array<bigint>")).alias(name)
    )


def is_recurring(parts: Column | str, part: Column) -> Column:
    """Check whether the sorted array ``parts`` contains ``part``. Uses binary search, as the array can be large."""

    def search_step(index: Column, bit: Column) -> Column:
        next_index = index + call_function("shiftleft", lit(1), bit)
        return when(get(parts, next_index) <= part, next_index).otherwise(index)

    bits = sequence(ceil(log2(size(parts) + 1)).cast("int"), lit(0))
    return (get(parts, aggregate(bits, lit(0), search_step)) == part).eqNullSafe(True)
