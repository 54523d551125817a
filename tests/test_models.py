"""Test the models against simple baselines on held-out data, and on small cases with known results."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, desc, lit, when

from shelfworth.defaults import QUARTER, SEASON
from shelfworth.period import Period
from shelfworth.plans.core.prices import price_history_as_of
from shelfworth.plans.holding.reports import build_chain_spans
from shelfworth.plans.models import anomalies, budget, costs, demand, segments
from shelfworth.plans.pricing.indexes import compute_panel_index
from shelfworth.sources.dataset import RetailData
from shelfworth.statements import load_statement
from tests.comparing import assert_matches_sql, connect_duckdb
from tests.tables import item, jan, movement, price, make_retail_data, snapshot

CUTOFF = QUARTER.last
SALES = f"({load_statement('regular_sale_lines')})"
COSTS = f"({load_statement('daily_costs')})"


@pytest.fixture
def data(spark, training_dir) -> RetailData:
    return RetailData.from_folder(spark, training_dir)


def table(data_dir: str, sql: str) -> pd.DataFrame:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).df()


def assert_same_predictions(
    left_df, right_df, keys: list[str], prediction_col: str
) -> None:
    prediction = col(prediction_col).cast("double")
    left, right = (
        {row[:-1]: row[-1] for row in df.select(*keys, prediction).collect()}
        for df in (left_df, right_df)
    )
    assert left == pytest.approx(right, rel=1e-9)


def last_cost_sql(as_of_date: str) -> str:
    return f"arg_max(costo, fecha_vigencia_desde) FILTER (fecha_vigencia_desde <= DATE '{as_of_date}')"


def test_demand_forecast_beats_recent_mean_baseline(data, training_dir):
    sql = f"""SELECT sucursal, codigo, sum(quantity) / 28 AS mean FROM {SALES}
              WHERE fecha BETWEEN DATE '2024-03-04' AND DATE '2024-03-31' GROUP BY ALL"""
    pdf = demand.forecast_demand(data.movements, CUTOFF).toPandas()
    pdf = pdf.merge(
        table(training_dir, sql), how="left", on=["sucursal", "codigo"]
    ).fillna({"mean": 0})
    assert (pdf.forecast_units >= 0).all()
    assert ((pdf.forecast_units - pdf.actual_units) ** 2).sum() < (
        (pdf["mean"] - pdf.actual_units) ** 2
    ).sum()


def test_demand_forecast_covers_recently_sold_items_without_leakage(messy, messy_dir):
    forecast_df = demand.forecast_demand(messy.movements, CUTOFF)
    sql = f"""SELECT r.sucursal, r.codigo, d.fecha, CAST(coalesce(sum(s.quantity), 0) AS BIGINT) AS actual_units
              FROM (SELECT DISTINCT sucursal, codigo FROM {SALES}
                    WHERE fecha BETWEEN DATE '2024-01-08' AND DATE '2024-03-31') AS r
              JOIN ({load_statement("season_days")}) AS d ON d.fecha BETWEEN DATE '2024-04-01' AND DATE '2024-04-14'
              LEFT JOIN {SALES} AS s USING (sucursal, codigo, fecha) GROUP BY ALL"""
    assert_matches_sql(forecast_df.drop("forecast_units"), sql, messy_dir)
    history_only_df = demand.forecast_demand(
        messy.movements.where(col("fecha") <= CUTOFF), CUTOFF
    )
    assert_same_predictions(
        forecast_df, history_only_df, ["sucursal", "codigo", "fecha"], "forecast_units"
    )


def test_change_probabilities_rank_changed_barcodes_higher(data):
    pdf = costs.change_probabilities(data.prices, CUTOFF).toPandas()
    positives = pdf.changed.sum()
    negatives = (~pdf.changed).sum()
    roc_auc = (
        pdf.probability.rank()[pdf.changed].sum() - positives * (positives + 1) / 2
    ) / (positives * negatives)
    assert pdf.probability.between(0, 1).all()
    assert roc_auc >= 0.85


def test_cost_forecast_beats_no_change_baseline(data):
    pdf = (
        costs.forecast_costs(data.prices, CUTOFF)
        .toPandas()
        .set_index("barras")
        .astype(float)
    )

    def mean_abs_log_error(predicted: pd.Series) -> float:
        return (
            np.log(predicted / pdf.actual_cost).abs().clip(upper=0.5).mean(skipna=False)
        )

    assert mean_abs_log_error(pdf.forecast_cost) < mean_abs_log_error(pdf.current_cost)


@pytest.mark.parametrize(
    ("model", "prediction", "outcome"),
    [
        (
            costs.change_probabilities,
            "probability",
            f"{last_cost_sql('2024-04-14')} <> current_cost AS changed",
        ),
        (
            costs.forecast_costs,
            "forecast_cost",
            f"{last_cost_sql('2024-04-30')} AS actual_cost",
        ),
    ],
    ids=["probability", "forecast"],
)
def test_cost_models_report_outcome_without_leakage(
    messy, messy_dir, model, prediction, outcome
):
    predictions_df = model(messy.prices, CUTOFF)
    sql = f"""SELECT barras, {last_cost_sql("2024-03-31")} AS current_cost, {outcome} FROM {COSTS}
              GROUP BY barras HAVING current_cost IS NOT NULL"""
    assert_matches_sql(predictions_df.drop(prediction), sql, messy_dir)
    history_only_df = model(
        messy.prices.where(col("fecha_vigencia_desde") <= CUTOFF), CUTOFF
    )
    assert_same_predictions(predictions_df, history_only_df, ["barras"], prediction)


def test_budget_beats_zero_baseline(data):
    pdf = (
        budget.forecast_holding_result(data, CUTOFF)
        .select("budgeted_result", "actual_result")
        .toPandas()
        .astype(float)
    )
    assert (
        pdf.budgeted_result - pdf.actual_result
    ).abs().sum() < 0.5 * pdf.actual_result.abs().sum()


def test_budget_covers_all_costed_stock_without_leakage(messy, messy_dir):
    budget_df = budget.forecast_holding_result(messy, CUTOFF)
    sql = f"""SELECT sucursal, id_seccion, count(*) AS item_count, sum(stock_units * cost) AS stock_value,
                     sum(stock_units * (later_cost - cost)) AS actual_result
              FROM (SELECT barras, {last_cost_sql("2024-03-31")} AS cost, {last_cost_sql("2024-04-30")} AS later_cost
                    FROM {COSTS} GROUP BY barras HAVING cost IS NOT NULL)
              JOIN ({load_statement("pricing_barcodes")}) USING (barras)
              JOIN ({load_statement("stock_levels")}) USING (codigo)
              JOIN ({load_statement("item_sections")}) USING (codigo)
              WHERE DATE '2024-03-31' BETWEEN since AND until AND stock_units > 0 GROUP BY ALL"""
    assert_matches_sql(budget_df.drop("budgeted_result"), sql, messy_dir)
    history_only_df = budget.forecast_holding_result(
        messy.replace(prices=price_history_as_of(messy.prices, CUTOFF)), CUTOFF
    )
    assert_same_predictions(
        budget_df, history_only_df, ["sucursal", "id_seccion"], "budgeted_result"
    )


def test_cost_imputation_beats_median_markup_baseline(data, training_dir):
    prices_pdf = table(
        training_dir, "FROM costos WHERE costo > 0 AND precio_minorista > 0"
    )
    train_pdf = prices_pdf[prices_pdf.fecha_vigencia_desde < "2024-04-01"]
    test_pdf = prices_pdf[prices_pdf.fecha_vigencia_desde >= "2024-04-01"]
    baseline = (
        test_pdf.precio_minorista
        * (train_pdf.costo / train_pdf.precio_minorista).median()
    )
    imputed_pdf = costs.impute_costs(data.prices, CUTOFF).where("costo > 0").toPandas()

    def clipped_mape(predicted: pd.Series, actual: pd.Series) -> float:
        return (
            (predicted / actual.astype(float) - 1)
            .abs()
            .clip(upper=1)
            .mean(skipna=False)
        )

    assert len(imputed_pdf) == len(test_pdf)
    assert clipped_mape(
        imputed_pdf.estimated_cost, imputed_pdf.costo
    ) <= 0.6 * clipped_mape(baseline, test_pdf.costo)


def test_cost_imputation_estimates_every_row_without_leakage(messy):
    imputed_df = costs.impute_costs(messy.prices, CUTOFF)
    masked_cost = when(col("fecha_vigencia_desde") > CUTOFF, None).otherwise(
        col("costo")
    )
    history_only_df = costs.impute_costs(
        messy.prices.withColumn("costo", masked_cost), CUTOFF
    )
    assert all(0 < row.estimated_cost < np.inf for row in imputed_df.collect())
    assert_same_predictions(
        imputed_df, history_only_df, ["id_costo_unificado"], "estimated_cost"
    )


def test_segmentation_converges_to_compact_clusters(data, training_dir):
    segments_df = segments.segment_items(data.movements, QUARTER)
    sql = f"""SELECT codigo, CAST(sum(quantity) AS BIGINT) AS units_sold, count(DISTINCT fecha) AS selling_days,
                     count(DISTINCT sucursal) AS branches, DATE '2024-03-31' - max(fecha) AS idle_days
              FROM {SALES} WHERE fecha BETWEEN DATE '2024-01-01' AND DATE '2024-03-31' GROUP BY codigo"""
    assert_matches_sql(segments_df.drop("segment"), sql, training_dir)

    pdf = segments_df.toPandas()
    features = np.column_stack(
        [np.log(pdf.units_sold), np.log(pdf.selling_days), pdf.branches, pdf.idle_days]
    )
    scaled_features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [scaled_features[pdf.segment == segment].mean(axis=0) for segment in range(6)]
    )
    sq_distances = ((scaled_features[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(pdf)), pdf.segment]
    assert assigned_sq_distances.sum() <= 0.25 * (scaled_features**2).sum()
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.95


def test_items_with_identical_sales_form_single_segment(spark, tmp_path):
    data = make_retail_data(
        spark, tmp_path, movements=[movement(code, jan(5), 3) for code in range(8)]
    )
    assert {
        row.segment for row in segments.segment_items(data.movements, QUARTER).collect()
    } == {0}


def test_lost_sales_scale_with_branch_volume_on_stockout_days(spark, tmp_path):
    # Item 1 has 20% of sales. It is out of stock on Jan 3 (branch closed) and Jan 4 (high volume).
    data = make_retail_data(
        spark,
        tmp_path,
        branches=[{"sucursal": "01", "canal": "MINORISTA"}],
        items=[item(1, "A")],
        prices=[price("A", jan(1), 10, precio_minorista=15)],
        stock=[snapshot(1, jan(1), 2), snapshot(1, jan(2), 0), snapshot(1, jan(5), 9)],
        movements=[movement(1, jan(day), 2) for day in (1, 2, 5)]
        + [
            movement(2, jan(day), units)
            for day, units in [(1, 8), (2, 8), (4, 20), (5, 8)]
        ],
    )
    (lost_sales,) = demand.estimate_lost_sales(data, Period(jan(1), jan(5))).collect()
    assert lost_sales[:4] == ("01", 1, jan(1), 1)
    assert lost_sales[4:7] == pytest.approx((4, 60, 20)) and not lost_sales.is_doubtful


def test_lost_sales_include_bulk_demand_and_exclude_bulk_sellout_day(spark, tmp_path):
    data = make_retail_data(
        spark,
        tmp_path,
        items=[item(1, "A")],
        prices=[price("A", jan(1), 100, precio_minorista=40)],
        stock=[snapshot(1, jan(1), 120), snapshot(1, jan(2), 0)],
        movements=[
            *(movement(1, jan(day), 120) for day in (1, 2)),
            *(movement(2, jan(day), 120) for day in (1, 2, 3)),
        ],
    )
    assert demand.estimate_lost_sales(data, Period(jan(1), jan(3))).collect() == [
        ("01", 1, jan(1), 1, 60, 2400, -3600, True)
    ]


def test_anomaly_score_increases_with_stock_jump_without_saturating(spark, tmp_path):
    jumps = {
        code: {1: 1_500, 2: 1_500_000, 3: 1_500_000_000}.get(code, 0)
        for code in range(1, 21)
    }
    data = make_retail_data(
        spark,
        tmp_path,
        branches=[{"sucursal": "01"}],
        items=[item(code, f"B{code}") for code in jumps],
        prices=[price(f"B{code}", jan(1), 10) for code in jumps],
        stock=[
            snapshot(code, jan(day), 10 + jump * (day > 1))
            for code, jump in jumps.items()
            for day in (1, 4)
        ],
    )
    scores_df = anomalies.compute_anomaly_scores(
        build_chain_spans(data, Period(jan(2), jan(30)))
    )
    score_by_item = dict(
        scores_df.where(col("fecha_stock") == lit(jan(5)))
        .select("codigo", "score")
        .collect()
    )
    assert score_by_item[3] > score_by_item[2] > score_by_item[1] > score_by_item[4]


def test_anomaly_scores_handle_extreme_loss_on_zero_cost_stock_and_extreme_shortfall(
    spark, tmp_path
):
    # Item 1 has zero cost when a mistyped cost and its correction arrive on the same day.
    cost_entries = [
        price("B1", jan(1), 0),
        price("B1", jan(5), 9_000_000),
        price("B1", jan(5), 9),
    ]
    codes = range(1, 6)
    data = make_retail_data(
        spark,
        tmp_path,
        branches=[{"sucursal": "01"}],
        items=[item(code, f"B{code}") for code in codes],
        prices=[*cost_entries, *(price(f"B{code}", jan(1), 10) for code in codes[1:])],
        stock=[
            *(snapshot(code, jan(1), 10) for code in codes),
            snapshot(2, jan(4), -2_000_000_000),
        ],
    )
    scores = (
        anomalies.compute_anomaly_scores(
            build_chain_spans(data, Period(jan(2), jan(5)))
        )
        .orderBy(desc("score"))
        .collect()
    )
    assert len(scores) == 20 and np.isfinite([row.score for row in scores]).all()
    assert {(row.codigo, row.fecha_stock) for row in scores[:2]} == {
        (1, jan(4)),
        (2, jan(5)),
    }


def test_injected_errors_have_highest_anomaly_scores(spark, tmp_path):
    codes = range(1, 31)
    days = [jan(day) for day in range(1, 31)]
    data = make_retail_data(
        spark,
        tmp_path,
        branches=[{"sucursal": "01"}],
        items=[item(code, f"B{code}") for code in codes],
        prices=[
            price(f"B{code}", day, 100 + day.day)
            for code in codes
            for day in days[::10]
        ]
        + [price("B7", jan(15), 11_100), price("B7", jan(16), 111)],
        movements=[
            movement(code, day, 500 if (code, day) == (9, jan(24)) else 2)
            for code in codes
            for day in days
        ],
        stock=[
            snapshot(code, day, 100 - 2 * day.day) for code in codes for day in days
        ],
    )
    scores = (
        anomalies.compute_anomaly_scores(
            build_chain_spans(data, Period(days[0], days[-1]))
        )
        .orderBy(desc("score"))
        .collect()
    )

    assert len(scores) == len(codes) * len(days)
    assert {(row.codigo, row.fecha_stock) for row in scores[:3]} == {
        (7, jan(14)),
        (7, jan(15)),
        (9, jan(24)),
    }
    assert not any(row.needs_review for row in scores[3:])


def test_panel_index_matches_least_squares_dummy_variable_fit(messy, messy_dir):
    sql = f"""SELECT barras, date_trunc('week', fecha_vigencia_desde) AS week, ln(costo) AS y FROM {COSTS}
              WHERE fecha_vigencia_desde BETWEEN DATE '2023-10-01' AND DATE '2024-04-30'"""
    pdf = table(messy_dir, sql)
    week_dummies = pd.get_dummies(pdf.week)
    design_matrix = np.hstack(
        [week_dummies.to_numpy()[:, 1:], pd.get_dummies(pdf.barras)]
    ).astype(float)
    week_effects = np.linalg.lstsq(design_matrix, pdf.y, rcond=None)[0][
        : week_dummies.shape[1] - 1
    ]

    index = compute_panel_index(messy.prices, SEASON).orderBy("week_start").toPandas()

    assert list(zip(index.week_start, index.observations)) == [
        (week.date(), n) for week, n in week_dummies.sum().items()
    ]
    np.testing.assert_allclose(
        index.cost_index, 100 * np.exp([0, *week_effects]), rtol=1e-9
    )


def test_panel_index_excludes_weeks_not_connected_to_base_week(spark, tmp_path):
    weeks = [date(2024, 1, 1) + timedelta(weeks=offset) for offset in range(5)]
    connected = [
        price("A", weeks[0], 10),
        price("A", weeks[2], 12),
        price("B", weeks[2], 100),
        price("B", weeks[4], 150),
    ]
    data = make_retail_data(
        spark,
        tmp_path,
        prices=[*connected, price("C", weeks[1], 1), price("C", weeks[3], 9)],
    )
    index = dict(
        compute_panel_index(data.prices, SEASON)
        .select("week_start", "cost_index")
        .collect()
    )
    assert index == pytest.approx({weeks[0]: 100, weeks[2]: 120, weeks[4]: 180})
