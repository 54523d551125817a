"""Daily position: net movement, stock and prices per branch, active item, barcode and day.

Two flags determine the source of each day's values:

* If the item *moved*, stock comes from that day's snapshots; otherwise from the latest earlier snapshot date.
* If the barcode was *repriced*, the price is that day's last entry; otherwise all entries from the
  latest earlier price date apply, or only the last one under the ``"latest_id"`` tie-break rule.

Each day has one row per combination of applicable snapshot and price entry, and no rows if either is
missing. Rows are deduplicated, except on quiet days (neither flag set), which preserve input duplicates.

Stock and prices are built separately as date spans and then intersected, so one plan covers all four
cases and nothing is shuffled at daily grain. Duplicates are represented by a count column.
"""

from __future__ import annotations

from enum import IntEnum

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    date_add,
    date_sub,
    explode,
    explode_outer,
    flatten,
    greatest,
    inline,
    lag,
    lead,
    lit,
    max_by,
    row_number,
    sequence,
    struct,
    when,
)

from shelfworth.operators.bags import (
    count_copies,
    explode_copies,
    split_copies_into_chunks,
)
from shelfworth.operators.joins import (
    MAX_BROADCAST_ROWS,
    broadcast_within_limit,
    join_lookup,
)
from shelfworth.operators.sizing import spread
from shelfworth.operators.spans import (
    SPAN_COLUMNS,
    intersect_spans,
    explode_spans_to_days,
)
from shelfworth.period import Period
from shelfworth.plans.core.items import (
    active_barcodes,
    active_items,
    find_shared_barcodes,
)
from shelfworth.plans.core.keys import BRANCH_ITEM_KEYS, BRANCH_ITEM_DAY_KEYS
from shelfworth.plans.core.movements import item_code, sign
from shelfworth.plans.core.prices import (
    PRICE_DAY,
    PRICE_ID,
    id_block,
    price_history_as_of,
    price_history,
)
from shelfworth.sources.dataset import RetailData

TIE_BREAK_RULES = ("all", "latest_id")

POSITION_VALUE_COLUMNS = [
    "movimientos_agrupados",
    "total_unidades",
    "costo_unitario",
    "costo_anterior",
    "precio_actual_mayorista",
    "precio_actual_minorista",
]

SUCCESSOR_COLUMNS = ["next_cost", "next_step", "ends_day"]

_PRICE_ORDER = [
    "barras",
    "costo_unitario",
    "costo_anterior",
    "precio_actual_mayorista",
    "precio_actual_minorista",
]
_STOCK_EVENT_COLUMNS = [
    *BRANCH_ITEM_DAY_KEYS,
    "carried_until",
    "is_counted_move",
    "net_units",
    "top_units",
]


class DayCase(IntEnum):
    """Classification of a day by whether the item moved and whether its barcode was repriced."""

    MOVED_AND_REPRICED = 1
    MOVED = 2
    REPRICED = 3
    QUIET = 4

    @property
    def moved(self) -> bool:
        """Whether the item has a movement line that day."""
        return self in (DayCase.MOVED_AND_REPRICED, DayCase.MOVED)

    @property
    def repriced(self) -> bool:
        """Whether the barcode has a price entry that day."""
        return self in (DayCase.MOVED_AND_REPRICED, DayCase.REPRICED)


def validate_tie_rule(ties: str) -> None:
    """Raise ``ValueError`` unless ``ties`` is one of ``TIE_BREAK_RULES``."""
    if ties not in TIE_BREAK_RULES:
        raise ValueError(f"{ties!r} is not one of the tie rules {TIE_BREAK_RULES}")


def build_position_spans(
    data: RetailData,
    period: Period,
    case: DayCase | None = None,
    codes: DataFrame | None = None,
    ties: str = "all",
    unskewed_filter: Column | None = None,
) -> DataFrame:
    """Build the position of every branch in ``data`` as distinct spans with ``day_case`` and ``copies``.

    Spans of one branch-item have identical or disjoint date ranges, and ``top_figure`` flags those with the highest
    stock quantity in their range. ``case`` filters to days of that case, and ``codes`` to the items in its ``codigo``
    column. If ``case`` is omitted, the output also includes ``SUCCESSOR_COLUMNS``, valid for ``top_figure`` spans.

    By default every step repartitions, so an item can have any number of rows. ``unskewed_filter``, a predicate on
    ``codigo``, selects only items known to have few rows: each item and barcode then stays in one task for all steps.
    """
    validate_tie_rule(ties)
    if case is not None and case.moved:
        data = data.replace(stock=data.stock.filter(period.covers("fecha_stock")))
    barcodes = _filter_by_item_codes(
        active_barcodes(data.items).filter(col("barras").isNotNull()), codes
    )
    history = price_history_as_of(data.prices, period.last)
    if codes is not None:
        history = join_lookup(
            history, barcodes.select("barras").distinct(), ["barras"], "left_semi"
        )
    includes_repriced_case = case in (None, DayCase.REPRICED)
    shared_movements = (
        get_shared_barcode_movements(data, period) if includes_repriced_case else None
    )
    events = _build_price_events(
        history, period, ties, shared_movements, in_blocks=unskewed_filter is None
    )
    stock = _build_stock_spans(data, period, codes, unskewed_filter)
    prices = _build_price_spans(events, barcodes, data, unskewed_filter)
    if case is not None:
        stock = stock.filter(col("moved") == case.moved)
        prices = prices.filter(col("repriced") == case.repriced)
    if includes_repriced_case:
        prices = _with_price_successors(prices, dealt=unskewed_filter is not None)

    is_quiet = ~col("moved") & ~col("repriced")
    net_units = when(col("moved"), col("net_units") * col("master_rows")).otherwise(0)
    spans = intersect_spans(
        stock, prices, ["codigo"], binned=unskewed_filter is None
    ).withColumns(
        {
            "day_case": _classify_day(),
            "movimientos_agrupados": net_units.cast(data.units_type),
            "copies": when(
                is_quiet, col("master_rows") * col("price_rows") * col("stock_rows")
            ).otherwise(1),
        }
    )
    if includes_repriced_case:
        has_branch_override = ~col("moved") & array_contains(
            "short_in", col("sucursal")
        )
        spans = spans.filter(
            col("only_in").eqNullSafe(when(has_branch_override, col("sucursal")))
        )
    successor_cols = SUCCESSOR_COLUMNS if case is None else []
    return spans.select(
        *BRANCH_ITEM_KEYS,
        "barras",
        *SPAN_COLUMNS,
        *POSITION_VALUE_COLUMNS,
        "day_case",
        "copies",
        "top_figure",
        *successor_cols,
    )


def with_next_cost(spans: DataFrame, window: WindowSpec) -> DataFrame:
    """Add the next span's cost and its change from ``costo_anterior``.

    ``window`` orders spans with the same date range. The last span is flagged ``ends_day`` and wraps to the first.
    """
    cost = col("costo_unitario")
    cost_change = col("costo_unitario") - col("costo_anterior")
    is_last = lead("first_day").over(window).isNull()

    def cyclic_lead(value: Column) -> Column:
        first = F.first(value).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return when(is_last, first).otherwise(lead(value).over(window))

    return spans.withColumns(
        {
            "next_cost": cyclic_lead(cost),
            "next_step": cyclic_lead(cost_change),
            "ends_day": is_last,
        }
    )


def build_daily_positions(
    data: RetailData, period: Period, case: DayCase | None = None
) -> DataFrame:
    """Explode the output of ``build_position_spans`` into one row per day (``fecha_stock``) and copy."""
    chunks = split_copies_into_chunks(build_position_spans(data, period, case))
    if case in (None, DayCase.QUIET):
        chunks = chunks.repartition(*BRANCH_ITEM_KEYS, "barras", "first_day", "lot")
    positions = explode_copies(explode_spans_to_days(chunks, "fecha_stock"))
    return positions.select(
        *BRANCH_ITEM_KEYS, "barras", "fecha_stock", *POSITION_VALUE_COLUMNS
    )


def get_movement_days(movements: DataFrame, period: Period) -> DataFrame:
    """Return each distinct branch, item and day in the period with a movement line, regardless of quantity."""
    return (
        movements.filter(period.covers("fecha"))
        .select("sucursal", item_code(), "fecha")
        .distinct()
    )


def get_shared_barcode_movements(data: RetailData, period: Period) -> DataFrame:
    """Return each shared barcode and day on which one of its active items moved, with the branches as ``moved_in``.

    In those branches, a repricing on that day is attributed to the items that moved; the others get no row.
    """
    shared_barcodes = find_shared_barcodes(
        active_items(data.items).select("codigo", "barras")
    ).distinct()
    movements = data.movements.filter(period.covers("fecha")).select(
        "sucursal", item_code(), "fecha"
    )
    shared_movements = movements.join(
        _broadcast_item_lookup(shared_barcodes, data.items), "codigo"
    )
    return shared_movements.groupBy("barras", "fecha").agg(
        collect_set("sucursal").alias("moved_in")
    )


def _broadcast_item_lookup(lookup: DataFrame, items: DataFrame) -> DataFrame:
    """Apply ``broadcast_within_limit`` to a lookup derived from the item master.

    The master is checked first because its row count is an upper bound and much cheaper to compute.
    """
    return (
        broadcast(lookup)
        if items.count() <= MAX_BROADCAST_ROWS
        else broadcast_within_limit(lookup)
    )


def _classify_day() -> Column:
    moved = col("moved")
    repriced = col("repriced")
    return (
        when(moved & repriced, DayCase.MOVED_AND_REPRICED.value)
        .when(moved, DayCase.MOVED.value)
        .when(repriced, DayCase.REPRICED.value)
        .otherwise(DayCase.QUIET.value)
    )


def _filter_by_item_codes(df: DataFrame, codes: DataFrame | None) -> DataFrame:
    """Filter to the items in ``codes``, if given. Spark pushes the semi join below aggregations if ``codes`` is small."""
    return df if codes is None else df.join(codes, "codigo", "left_semi")


def _repartition_by_item(
    df: DataFrame, data: RetailData, unskewed_filter: Column
) -> DataFrame:
    """Apply ``unskewed_filter`` and repartition by item, so that stock and prices are co-partitioned."""
    partitioned = df.filter(unskewed_filter).repartition("codigo")
    return spread(
        partitioned, "codigo", sized_by=(data.movements, data.prices, data.stock)
    )


def _build_stock_spans(
    data: RetailData,
    period: Period,
    codes: DataFrame | None,
    unskewed_filter: Column | None,
) -> DataFrame:
    """Build the validity spans of each distinct stock quantity per branch-item."""
    quantity, on_hand = (
        col(name).cast(data.units_type)
        for name in ("cantidad_movimiento", "existencia")
    )
    movements = data.movements.filter(period.covers("fecha")).select(
        "sucursal",
        item_code(),
        "fecha",
        lit(True).alias("has_line"),
        (quantity * sign()).alias("net_units"),
    )
    snapshots = data.stock.filter(col("fecha_stock") <= lit(period.last)).select(
        *BRANCH_ITEM_KEYS, "fecha_stock", on_hand.alias("total_unidades")
    )
    if unskewed_filter is None:
        stock_events = _join_stock_snapshots(movements, snapshots, period, codes)
    else:
        daily_movements = movements.groupBy(*BRANCH_ITEM_DAY_KEYS).agg(
            F.sum("net_units").alias("net_units")
        )
        combined = _filter_by_item_codes(
            daily_movements.unionByName(snapshots, allowMissingColumns=True), codes
        )
        stock_events = _forward_fill_stock(
            _repartition_by_item(combined, data, unskewed_filter), period
        )
    spans = _split_events_into_spans(stock_events, "moved", col("is_counted_move"))
    is_max_quantity = (
        col("total_unidades").eqNullSafe(col("top_units")).alias("top_figure")
    )
    return spans.select(
        *BRANCH_ITEM_KEYS,
        *SPAN_COLUMNS,
        "moved",
        "net_units",
        "total_unidades",
        "stock_rows",
        is_max_quantity,
    )


def _forward_fill_stock(df: DataFrame, period: Period) -> DataFrame:
    """Build one row per stock event and quantity from daily movements and snapshots already partitioned by item."""
    snapshot_quantity = when(col("fecha_stock").isNotNull(), struct("total_unidades"))
    events = df.groupBy(
        *BRANCH_ITEM_KEYS, coalesce("fecha", "fecha_stock").alias("fecha")
    ).agg(
        F.max(col("fecha_stock").isNull()).alias("has_line"),
        F.max("net_units").alias("net_units"),
        F.max("fecha_stock").alias("fecha_stock"),
        F.max("total_unidades").alias("top_units"),
        collect_list(snapshot_quantity).alias("figures"),
    )
    timeline = _build_stock_timeline(events, period, "figures")
    return count_copies(
        timeline.select(*_STOCK_EVENT_COLUMNS, inline("figures")), "stock_rows"
    )


def _join_stock_snapshots(
    movements: DataFrame, snapshots: DataFrame, period: Period, codes: DataFrame | None
) -> DataFrame:
    """Build one row per stock event and quantity, supporting any number of snapshots per day.

    Single-snapshot days keep their quantity in the timeline. Only opening stock and days with
    multiple snapshots are joined back to ``snapshots``.
    """
    on_hand = col("total_unidades")
    period_snapshots = snapshots.filter(period.covers("fecha_stock")).select(
        *BRANCH_ITEM_KEYS,
        col("fecha_stock").alias("fecha"),
        lit(False).alias("has_line"),
        on_hand.alias("top_units"),
    )
    event_days = (
        movements.unionByName(period_snapshots, allowMissingColumns=True)
        .groupBy(*BRANCH_ITEM_DAY_KEYS)
        .agg(
            F.max("has_line").alias("has_line"),
            F.sum("net_units").alias("net_units"),
            F.max(when(~col("has_line"), col("fecha"))).alias("fecha_stock"),
            F.max("top_units").alias("top_units"),
            (count_if(~col("has_line")) == 1).alias("counted_once"),
        )
    )
    # Opening stock uses only the latest snapshot date before the period, and is dated the day before it starts.
    opening_stock = (
        snapshots.filter(col("fecha_stock") < lit(period.first))
        .groupBy(*BRANCH_ITEM_KEYS)
        .agg(F.max(struct("fecha_stock", on_hand.alias("top_units"))).alias("latest"))
        .select(
            *BRANCH_ITEM_KEYS,
            lit(period.eve).alias("fecha"),
            lit(False).alias("has_line"),
            "latest.*",
        )
        .withColumn("counted_once", lit(False))
    )
    events = _filter_by_item_codes(
        event_days.unionByName(opening_stock, allowMissingColumns=True), codes
    )
    timeline = _build_stock_timeline(events, period, "counted_once")
    joined = timeline.filter(~col("counted_once")).join(
        _filter_by_item_codes(snapshots, codes), [*BRANCH_ITEM_KEYS, "fecha_stock"]
    )
    return count_copies(
        joined.select(*_STOCK_EVENT_COLUMNS, "total_unidades"), "stock_rows"
    ).union(
        timeline.filter("counted_once").select(
            *_STOCK_EVENT_COLUMNS, col("top_units").alias("total_unidades"), lit(1)
        )
    )


def _build_stock_timeline(
    events: DataFrame, period: Period, fill_col: str
) -> DataFrame:
    """Return events affecting the period, with ``top_units`` and ``fill_col`` forward-filled from the latest snapshot."""
    # Filter null keys here rather than in a later join, so both consumers of the timeline reuse its shuffles.
    events = events.filter("sucursal IS NOT NULL AND codigo IS NOT NULL")

    item_window = Window.partitionBy(*BRANCH_ITEM_KEYS).orderBy("fecha")
    # A snapshot on a day without movement only takes effect the next day.
    last_carried_day = when(col("has_line"), date_sub("fecha", 1)).otherwise(
        col("fecha")
    )
    timeline = events.withColumns(
        {
            "fecha_stock": F.max("fecha_stock").over(item_window),
            "top_units": max_by("top_units", "fecha_stock").over(item_window),
            fill_col: max_by(fill_col, "fecha_stock").over(item_window),
            "carried_until": coalesce(
                lead(last_carried_day).over(item_window), lit(period.last)
            ),
        }
    )

    has_movement_and_snapshot = col("has_line") & (col("fecha_stock") == col("fecha"))
    return _clip_events_to_period(timeline, period).withColumn(
        "is_counted_move", has_movement_and_snapshot
    )


def _build_price_events(
    history: DataFrame,
    period: Period,
    ties: str,
    shared_movements: DataFrame | None,
    in_blocks: bool,
) -> DataFrame:
    """Return the distinct costs and prices per barcode and day, with the last day they are carried forward to.

    With ``in_blocks``, each day's entries are summarized by ID block and only the summaries are sorted per barcode.
    Joining them back adds the previous cost and that day's ``shared_movements``, and drops entries that don't affect
    the period. Otherwise each entry acts as its own summary, and the history is shuffled only once.
    """
    entries = price_history(history).filter(col("barras").isNotNull())
    if in_blocks:
        entries = entries.withColumn("block", id_block())
        block_keys = ["barras", PRICE_DAY, "block"]
        summaries = entries.groupBy(*block_keys).agg(
            F.max(PRICE_ID).alias("last_id"),
            max_by("costo", PRICE_ID).alias("cost"),
            count("*").alias("entries"),
        )
        block_window = Window.partitionBy(*block_keys).orderBy(PRICE_ID)
        previous_cost = when(
            row_number().over(block_window) == 1, col("cost")
        ).otherwise(lag("costo").over(block_window))
        enriched = entries.join(
            _build_price_timeline(summaries, period, shared_movements), block_keys
        )
    else:
        summaries = entries.withColumnRenamed(PRICE_ID, "last_id").withColumnRenamed(
            "costo", "cost"
        )
        previous_cost = col("cost")
        entry_cols = {PRICE_ID: col("last_id"), "costo": col("cost")}
        enriched = _build_price_timeline(
            summaries.withColumn("entries", lit(1)),
            period,
            shared_movements,
            **entry_cols,
        )
    enriched = enriched.withColumns(
        {
            "costo_anterior": coalesce(previous_cost, "costo"),
            "closes_day": col(PRICE_ID).eqNullSafe(col("last_id")),
        }
    )
    return (
        (enriched if ties == "all" else enriched.filter("closes_day"))
        .groupBy(
            "barras",
            "entries",
            *([] if shared_movements is None else ["moved_in"]),
            "fecha",
            "carried_until",
            col("costo").alias("costo_unitario"),
            "costo_anterior",
            col("precio_mayorista").alias("precio_actual_mayorista"),
            col("precio_minorista").alias("precio_actual_minorista"),
        )
        .agg(
            count("*").alias("price_rows"),
            (period.covers("fecha") & F.max("closes_day")).alias("closes_day"),
        )
    )


def _build_price_timeline(
    summaries: DataFrame,
    period: Period,
    shared_movements: DataFrame | None,
    **extra_cols: Column,
) -> DataFrame:
    """Return summaries affecting the period, with the previous ``cost`` and each day's last ID and entry count.

    ``extra_cols`` adds columns computed from each summary's original values.
    """
    day_window = (
        Window.partitionBy("barras")
        .orderBy(PRICE_DAY)
        .rangeBetween(Window.currentRow, Window.currentRow)
    )
    if shared_movements is not None:
        summaries = (
            summaries.unionByName(
                shared_movements.withColumnRenamed("fecha", PRICE_DAY),
                allowMissingColumns=True,
            )
            .withColumn(
                "moved_in", F.first("moved_in", ignorenulls=True).over(day_window)
            )
            .filter(col("last_id").isNotNull())
        )
    barcode_window = Window.partitionBy("barras").orderBy(PRICE_DAY, "last_id")
    timeline = summaries.withColumns(
        {
            **extra_cols,
            "fecha": col(PRICE_DAY),
            "cost": lag("cost").over(barcode_window),
            "carried_until": coalesce(
                date_sub(lead(PRICE_DAY).over(barcode_window), 1), lit(period.last)
            ),
        }
    )
    daily_aggs = {
        "last_id": F.max("last_id"),
        "carried_until": F.max("carried_until"),
        "entries": F.sum("entries"),
    }
    timeline = timeline.withColumns(
        {name: agg.over(day_window) for name, agg in daily_aggs.items()}
    )
    # Entries with a null date sort first, but never take effect themselves.
    return _clip_events_to_period(timeline.filter(col(PRICE_DAY).isNotNull()), period)


def _clip_events_to_period(events: DataFrame, period: Period) -> DataFrame:
    """Keep events in the period or carried forward into it, dating the latter to the day before it starts."""
    relevant = events.filter(col("carried_until") >= lit(period.first))
    return relevant.withColumn("fecha", greatest("fecha", lit(period.eve)))


def _build_price_spans(
    events: DataFrame,
    barcodes: DataFrame,
    data: RetailData,
    unskewed_filter: Column | None,
) -> DataFrame:
    """Build the validity spans of each distinct set of costs and prices per active item and barcode.

    An item's barcodes can be repriced on different days, so spans of the few multi-barcode items
    are split into single days to align them. ``crowded_day`` is the first day of a span that may
    overlap other spans of the same item.
    """
    items = data.items
    per_item = (
        active_items(items)
        .groupBy("codigo")
        .agg((F.min("barras") != F.max("barras")).alias("day_by_day"))
    )
    multi_barcode_items = _broadcast_item_lookup(per_item.filter("day_by_day"), items)
    item_events = events.join(
        barcodes.join(multi_barcode_items, "codigo", "left"), "barras"
    )
    if unskewed_filter is not None:
        item_events = _repartition_by_item(item_events, data, unskewed_filter)
    return (
        _split_events_into_spans(item_events, "repriced", col("closes_day"))
        .withColumn(
            "day", explode_outer(when(col("day_by_day"), sequence(*SPAN_COLUMNS)))
        )
        .withColumns({bound: coalesce("day", bound) for bound in SPAN_COLUMNS})
        .withColumn(
            "crowded_day",
            when(col("day_by_day") | (col("entries") > 1), col("first_day")),
        )
        .drop("day", "day_by_day", "closes_day", "entries")
    )


def _with_price_successors(prices: DataFrame, dealt: bool) -> DataFrame:
    """Add ``SUCCESSOR_COLUMNS`` to price spans before they fan out across branches and stock quantities.

    All branches share one price sequence per item, except those in ``short_in``, where a repricing may be attributed
    to other items that moved. Each of these also gets a sequence without those repricings, tagged with ``only_in``.
    Set ``dealt`` if the spans are already partitioned by item, to skip repartitioning.
    """
    item_day_keys = ["codigo", "crowded_day", "first_day"]
    excluded_branches = when(col("repriced"), col("moved_in"))
    # Co-locate an item's non-overlapping spans so they compress well; the period length bounds their number.
    price_sequences = (
        (prices if dealt else prices.repartition("codigo", "crowded_day"))
        .withColumn(
            "short_in",
            array_distinct(
                flatten(
                    collect_set(excluded_branches).over(
                        Window.partitionBy(item_day_keys)
                    )
                )
            ),
        )
        .withColumn(
            "only_in", explode(concat("short_in", array(lit(None).cast("string"))))
        )
        .filter(~array_contains(excluded_branches, col("only_in")).eqNullSafe(True))
    )
    return with_next_cost(
        price_sequences,
        Window.partitionBy(*item_day_keys, "only_in").orderBy(*_PRICE_ORDER),
    )


def _split_events_into_spans(
    events: DataFrame, flag_col: str, applies_on_event_day: Column
) -> DataFrame:
    """Split each event into an event-day span, marked by ``flag_col``, and a carry-forward span to ``carried_until``."""

    def build_span(is_event: bool, first_day: Column, last_day: Column) -> Column:
        return struct(
            lit(is_event).alias(flag_col),
            first_day.alias("first_day"),
            last_day.alias("last_day"),
        )

    event_span = build_span(
        True, col("fecha"), when(applies_on_event_day, col("fecha"))
    )
    carry_forward_span = build_span(False, date_add("fecha", 1), col("carried_until"))
    spans = events.select("*", inline(array(event_span, carry_forward_span)))
    return spans.filter(col("first_day") <= col("last_day")).drop(
        "fecha", "carried_until"
    )
