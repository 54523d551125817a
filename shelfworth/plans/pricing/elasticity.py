"""Estimate the elasticity of sales with respect to the markup over cost."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, covar_pop, date_add, log, var_pop, when

from shelfworth.functions.amounts import safe_divide
from shelfworth.functions.days import week_start
from shelfworth.operators.asof import asof_join
from shelfworth.plans.core.items import with_section
from shelfworth.plans.core.movements import (
    item_code,
    filter_regular_lines,
    units_sold_by,
)
from shelfworth.plans.core.prices import has_plausible_markup, item_prices
from shelfworth.sources.dataset import RetailData

# Below this much variation in log markup, the regression would only fit shelf price rounding noise.
MIN_MARKUP_VARIATION = 0.001


def estimate_markup_elasticity(data: RetailData) -> DataFrame:
    """Regress log weekly units on log markup for each section, with item fixed effects.

    Each week uses prices as of its Thursday. Weeks with an implausible markup are excluded. The fit
    needs only each item's variance and covariance.
    """
    thursday = date_add(week_start("fecha"), 3).alias("fecha")
    weekly_sales = units_sold_by(
        filter_regular_lines(data.movements), item_code(), thursday
    )
    log_markup = log(safe_divide(col("precio_minorista"), col("costo")))
    log_units = log("units_sold")
    count = F.count("*")
    item_stats = (
        asof_join(
            weekly_sales,
            item_prices(data).drop("precio_mayorista"),
            ["codigo"],
            "fecha",
        )
        .filter(has_plausible_markup())
        .groupBy("codigo")
        .agg(
            count.alias("weeks"),
            (var_pop(log_markup) * count).alias("variation"),
            (covar_pop(log_markup, log_units) * count).alias("covariation"),
        )
    )
    variation = F.sum("variation")
    return (
        with_section(item_stats, data.items)
        .groupBy("id_seccion")
        .agg(
            F.sum("weeks").alias("observations"),
            count.alias("item_count"),
            when(
                variation >= MIN_MARKUP_VARIATION, F.sum("covariation") / variation
            ).alias("elasticity"),
        )
    )
