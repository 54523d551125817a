"""Jobs exposed as CLI subcommands.

Each command takes the input data followed by its CLI arguments, in order; parameters with a default become
options. Its docstring is used as the help text, and an integer return value becomes the process exit code.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql.streaming import StreamingQuery

from shelfworth.period import Period
from shelfworth.plans.holding import archive, closing, job, nightly, restatement
from shelfworth.plans.holding.backfill import run_queue
from shelfworth.plans.inventory import ledger
from shelfworth.plans.loading import movements as movement_loads
from shelfworth.plans.loading import price_lists
from shelfworth.sources.dataset import RetailData
from shelfworth.streaming import holding, movements, prices, stock
from shelfworth.streaming.feeds import StreamRun, with_feeds


def run(
    data: RetailData,
    branch: str,
    stock_table: str,
    output_table: str,
    period: Period,
    ties: str = "all",
) -> None:
    """Write a branch's holding rows for a period."""
    job.run_branch_period(
        data.spark,
        branch,
        stock_table,
        output_table,
        period.first,
        period.last,
        data,
        ties,
    )


def chain(
    data: RetailData, output_table: str, period: Period, ties: str = "all"
) -> None:
    """Write all branches' holding rows for a period."""
    job.run_chain(data, period, output_table, ties)


def night(
    data: RetailData, branch: str, output_table: str, day: date, ties: str = "all"
) -> None:
    """Incrementally load one day of a branch's holding rows."""
    nightly.run_night(data, branch, day, output_table, ties)


def restate(
    data: RetailData,
    branch: str,
    output_table: str,
    period: Period,
    closed_at: datetime,
    ties: str = "all",
) -> None:
    """Restate a period to include late-arriving rows loaded after its close."""
    changes = restatement.restate_period(
        data, branch, period, output_table, closed_at, ties
    )
    print(f"item-days restated: {changes.count()}")


def verify(
    data: RetailData, branch: str, holding_table: str, period: Period, ties: str = "all"
) -> int:
    """List the stored days that differ from a fresh run, and exit with 1 if there are any."""
    stale_days = (
        restatement.outdated_days(data, branch, period, holding_table, ties)
        .orderBy("fecha_stock")
        .collect()
    )
    for row in stale_days:
        print(
            f"{row.fecha_stock} is outdated: {row.stored_rows} rows stored, {row.current_rows} now"
        )
    return 1 if stale_days else 0


def backfill(
    data: RetailData, output_table: str, log_table: str, ties: str = "all"
) -> None:
    """Process the scheduler's queued run requests."""
    run_queue(data, output_table, log_table, ties=ties)


def close(data: RetailData, journal_table: str, period: Period) -> None:
    """Post the holding result for each open month, from the first accounting day through a month end."""
    closing.close_months(data, period, journal_table)


def archive_period(
    data: RetailData, holding_table: str, archive_table: str, period: Period
) -> None:
    """Move a closed period from the holding table to an archive stored as date ranges."""
    archive.archive_period(data.spark, holding_table, archive_table, period)


def restore(
    data: RetailData,
    branch: str,
    archive_table: str,
    holding_table: str,
    period: Period,
) -> None:
    """Restore a branch's archived days to a holding table."""
    archive.restore_period(data.spark, archive_table, holding_table, branch, period)


def load_movements(data: RetailData, curated_table: str, quarantine_table: str) -> None:
    """Load raw movements into a curated table and quarantine invalid records."""
    totals = movement_loads.load_movements(data, curated_table, quarantine_table)
    for status, count in sorted(totals.groupBy("status").sum("movements").collect()):
        print(f"{status}: {count}")


def load_price_lists(
    data: RetailData, accepted_table: str, quarantine_table: str
) -> None:
    """Parse supplier price lists into a typed table and quarantine invalid lines."""
    price_lists.load_price_lists(data.price_lists, accepted_table, quarantine_table)


def rebuild_prices(data: RetailData, prices_table: str) -> None:
    """Rebuild the daily prices table from the price history."""
    price_lists.initialize_daily_prices(data.prices, prices_table)


def merge_price_lists(data: RetailData, prices_table: str) -> None:
    """Upsert accepted supplier price list lines into the daily prices table."""
    price_lists.merge_price_lists(data.price_lists, prices_table)


def rebuild_ledger(data: RetailData, output_table: str, period: Period) -> None:
    """Rebuild a daily stock table from the opening count and the period's movements."""
    ledger.rebuild_ledger(data, period, output_table)


def keep_holding(
    data: RetailData,
    inbox: str,
    branch: str,
    table: str,
    period: Period,
    stream: StreamRun,
    ties: str = "all",
    decimals: int = 0,
) -> StreamingQuery:
    """Start a stream that maintains a branch's holding table."""
    return holding.keep_holding_table(
        with_feeds(data, inbox, decimals), branch, period, table, stream, ties
    )


def keep_totals(
    data: RetailData, inbox: str, table: str, stream: StreamRun
) -> StreamingQuery:
    """Start a stream that aggregates net units per branch, item and day."""
    return movements.start_daily_totals_stream(
        with_feeds(data, inbox).movements, table, stream
    )


def keep_journal(
    data: RetailData, inbox: str, table: str, stream: StreamRun
) -> StreamingQuery:
    """Start a stream that appends each movement to a journal, valued at the cost as of its date."""
    return movements.start_valued_journal_stream(
        with_feeds(data, inbox).movements, data, table, stream
    )


def keep_balances(
    data: RetailData, inbox: str, table: str, period: Period, stream: StreamRun
) -> StreamingQuery:
    """Start a stream that maintains the book stock balance per branch and item."""
    return stock.keep_balances(
        with_feeds(data, inbox).movements, data.stock, period, table, stream
    )


def keep_overdue_stock(
    data: RetailData, inbox: str, table: str, stream: StreamRun
) -> StreamingQuery:
    """Start a stream that tracks item-days with movements but a missing or late stock snapshot."""
    feeds = with_feeds(data, inbox)
    return stock.keep_overdue_stock(feeds.movements, feeds.stock, table, stream)


def keep_prices(
    data: RetailData, inbox: str, table: str, stream: StreamRun
) -> StreamingQuery:
    """Start a stream that maintains the latest price per barcode."""
    return prices.start_current_prices_stream(
        with_feeds(data, inbox).prices, table, stream
    )


def keep_alerts(
    data: RetailData, inbox: str, table: str, stream: StreamRun
) -> StreamingQuery:
    """Start a stream that maintains the active cost jump alerts."""
    return prices.start_cost_alerts_stream(
        with_feeds(data, inbox).prices, table, stream
    )


HOLDING_JOBS = (
    run,
    chain,
    night,
    restate,
    verify,
    backfill,
    close,
    archive_period,
    restore,
)
LOADS = (
    load_movements,
    load_price_lists,
    rebuild_prices,
    merge_price_lists,
    rebuild_ledger,
)
STREAMS = (
    keep_holding,
    keep_totals,
    keep_journal,
    keep_balances,
    keep_overdue_stock,
    keep_prices,
    keep_alerts,
)
