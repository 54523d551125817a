"""Detection of data entry errors in costs and quantities."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, lag, lead, when

from shelfworth.operators.bags import count_copies
from shelfworth.operators.histograms import with_median
from shelfworth.plans.core.movements import quantity
from shelfworth.plans.core.prices import PRICE_DAY, PRICE_ID, daily_costs
from shelfworth.sources.scratch import materialize


def detect_cost_spikes(prices: DataFrame, factor: int = 3) -> DataFrame:
    """Return daily costs at least ``factor`` times higher, or lower, than both the previous and the next cost."""
    barcode_window = Window.partitionBy("barras").orderBy(PRICE_DAY)
    cost = col("costo")
    prev_cost = lag("costo").over(barcode_window)
    next_cost = lead("costo").over(barcode_window)
    is_spike_up = (cost >= prev_cost * factor) & (cost >= next_cost * factor)
    is_spike_down = (prev_cost >= cost * factor) & (next_cost >= cost * factor)
    flagged_costs = daily_costs(prices).select(
        "barras",
        PRICE_DAY,
        PRICE_ID,
        cost,
        prev_cost.alias("cost_before"),
        next_cost.alias("cost_after"),
        when(is_spike_up, "up").when(is_spike_down, "down").alias("direction"),
        datediff(lead(PRICE_DAY).over(barcode_window), PRICE_DAY).alias(
            "days_in_force"
        ),
    )
    return flagged_costs.filter(col("direction").isNotNull())


def detect_quantity_outliers(
    movements: DataFrame, factor: int = 20, min_lines: int = 10
) -> DataFrame:
    """Return lines whose quantity is an outlier for their branch, item and movement type.

    An outlier differs from the median by more than ``factor * (abs(median) + MAD)``, where MAD is the median absolute
    deviation. Both medians are computed exactly from quantity histograms, so high-volume items' lines are never sorted.
    """
    group_keys = ["sucursal", "codigo_articulo", "tipo_movimiento"]
    quantity_col = "cantidad_movimiento"
    lines = movements.select(
        "id_movimiento", *group_keys, quantity().alias(quantity_col)
    ).dropna()

    counts = count_copies(lines.distinct().drop("id_movimiento"), "lines")
    counts = counts.withColumn(
        "group_lines", F.sum("lines").over(Window.partitionBy(*group_keys))
    )
    counts = with_median(
        counts.filter(col("group_lines") >= min_lines),
        "usual_quantity",
        group_keys,
        quantity_col,
        "lines",
    )
    counts = counts.withColumn(
        "distance", F.abs(col(quantity_col) - col("usual_quantity"))
    )
    counts = with_median(counts, "usual_deviation", group_keys, "distance", "lines")
    outliers = counts.filter(
        col("distance") > (col("usual_deviation") + F.abs("usual_quantity")) * factor
    )

    # Materialize so Spark knows the actual size and can broadcast it if small, avoiding a shuffle of the lines.
    outlier_lookup = materialize(
        outliers.select(*group_keys, quantity_col, "usual_quantity", "usual_deviation")
    )
    outlier_lines = lines.join(outlier_lookup, [*group_keys, quantity_col]).select(
        *lines.columns, "usual_quantity", "usual_deviation"
    )
    return outlier_lines.dropDuplicates(["id_movimiento"])
