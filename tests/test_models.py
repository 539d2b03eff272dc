"""Model tests covering holdout performance, recovery of synthetic effects and data leakage."""

from __future__ import annotations

import json
import math
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from statistics import mean

import pandas as pd
import pytest

from cartquote import Inputs
from cartquote.models import DEFAULT_CUTOFF, recommend
from cartquote.models.conversion import predict_cart_conversion
from cartquote.models.features import build_cart_examples
from cartquote.models.forecast import forecast_daily_savings, forecast_daily_series
from cartquote.models.trials import measure_trial_uplift
from cartquote.models.verdicts import verdict
from tests.comparison import Expected
from tests.tables import NOON, Tables


def test_conversion_scores_rank_held_out_carts(spark, sample_folder, tmp_path):
    scores = predict_cart_conversion(
        spark, sample_folder(0.01), str(tmp_path)
    ).toPandas()

    num_positive = scores.converted.sum()
    num_negative = (~scores.converted).sum()
    rank_sum = scores.score.rank()[scores.converted].sum()
    area_under_roc = (rank_sum - num_positive * (num_positive + 1) / 2) / (
        num_positive * num_negative
    )
    metrics = json.loads((tmp_path / "quality.json").read_text())
    assert area_under_roc > 0.68
    assert metrics["area_under_roc"] == pytest.approx(area_under_roc, abs=0.005)
    assert scores.score.mean() == pytest.approx(scores.converted.mean(), abs=0.05)
    assert scores.score.between(0, 1).all() and (tmp_path / "model").is_dir()


def test_invoices_on_or_after_cart_date_affect_label_but_not_features(spark, tmp_path):
    tables = Tables()
    invoice_offsets = {
        "none": None,
        "same day": 0,
        "seventh day": 7,
        "eighth day": 8,
        "day before": -1,
    }
    case_by_cart = {}
    for household, (name, days) in enumerate(invoice_offsets.items()):
        case_by_cart[tables.cart([], household_id=household)] = name
        tables.invoice([], customer_id=household, voided_id=1)
        if days is not None:
            tables.invoice(
                [], customer_id=household, issued_date=NOON.date() + timedelta(days)
            )
    tables.cart([], household_id=None)
    tables.cart([], as_of=None)

    examples = build_cart_examples(
        Inputs.from_folder(spark, tables.write(tmp_path))
    ).collect()
    features = {case_by_cart[row.cart_id]: tuple(row)[5:] for row in examples}
    assert {case_by_cart[row.cart_id] for row in examples if row.converted} == {
        "same day",
        "seventh day",
    }
    assert [name for name in invoice_offsets if features[name] != features["none"]] == [
        "day before"
    ]


def test_recommendations_outperform_popularity_baseline(spark, sample_folder):
    folder = sample_folder(0.01)
    bookings = Expected(folder).query(
        """SELECT household_id, product_id, as_of::DATE AS day
        FROM cart_lines JOIN carts USING (cart_id) JOIN products USING (product_id)
        WHERE household_id IS NOT NULL AND as_of IS NOT NULL"""
    )
    train = defaultdict(set)
    holdout = defaultdict(set)
    recommended = defaultdict(set)
    for household, product, day in zip(*bookings.to_pydict().values()):
        (train if day < DEFAULT_CUTOFF else holdout)[household].add(product)
    for row in recommend.recommend_products(spark, folder).collect():
        recommended[row.household_id].add(row.product_id)

    popularity = Counter(product for booked in train.values() for product in booked)
    ranking = [product for product, _ in popularity.most_common()]
    baseline = {
        h: set([p for p in ranking if p not in booked][:10])
        for h, booked in train.items()
    }

    def count_hits(predictions):
        return sum(
            bool(products & holdout[household])
            for household, products in predictions.items()
        )

    assert recommended.keys() == train.keys()
    assert all(
        len(recommended[household] - booked) == 10
        for household, booked in train.items()
    )
    assert count_hits(recommended) > 2 * count_hits(baseline)


def test_recommends_all_unbooked_products_in_small_catalog(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(recommend, "_PRODUCTS_PER_SLICE", 2)
    monkeypatch.setattr(recommend, "_HOUSEHOLDS_PER_BLOCK", 1)
    tables = Tables()
    products = [tables.product(10) for _ in range(5)]
    tables.cart([(product, 1) for product in products[:4]], household_id=2**40)
    tables.cart([(products[0], 1), (None, 1)], household_id=2)
    tables.cart([(products[1], 1)], household_id=3, as_of=datetime(2025, 7, 1))

    rows = recommend.recommend_products(spark, tables.write(tmp_path)).collect()
    assert sorted((row.household_id, row.product_id) for row in rows) == [
        *((2, product) for product in products[1:]),
        (2**40, products[4]),
    ]
    assert sorted(row.rank_no for row in rows) == [1, 1, 2, 3, 4]


def compute_seasonal_baseline(day):
    seasonal_factor = 1 + 0.5 * math.sin(2 * math.pi * day.toordinal() / 365.25)
    return round(100_000 * seasonal_factor * (0.5 if day.weekday() == 5 else 1))


def test_forecast_is_stable_at_one_year_boundary_and_robust_to_outlier_date(spark):
    def compute_mape(history_days, outliers=()):
        days = [DEFAULT_CUTOFF - timedelta(n + 1) for n in range(history_days)]
        history = [*((day, compute_seasonal_baseline(day)) for day in days), *outliers]
        daily_df = spark.createDataFrame(history, "day DATE, sales BIGINT")
        rows = forecast_daily_series(
            daily_df, ["sales"], DEFAULT_CUTOFF, date(2025, 12, 31)
        ).collect()
        return mean(
            abs(row.predicted_sales / compute_seasonal_baseline(row.day) - 1)
            for row in rows
        )

    errors = [
        compute_mape(365),
        compute_mape(364),
        compute_mape(365, [(date(1970, 1, 1), 50)]),
    ]
    assert max(errors) < 0.02 and max(errors) - min(errors) < 0.005
    # One month is too short to fit seasonality, but must not underperform its own mean (MAPE 1.04).
    assert compute_mape(30) < 1


def test_forecast_ignores_spikes_and_future_data(spark):
    days = [date(2024, 1, 1) + timedelta(n) for n in range(731)]
    history = [
        (day, compute_seasonal_baseline(day) * (30 if day.toordinal() % 60 == 0 else 1))
        for day in days
    ]
    daily_df = spark.createDataFrame(history, "day DATE, sales BIGINT")

    def predict_sales(history_df):
        rows = forecast_daily_series(
            history_df, ["sales"], DEFAULT_CUTOFF, days[-1]
        ).collect()
        return {row.day: row.predicted_sales for row in rows}

    predicted = predict_sales(daily_df)
    assert (
        mean(
            abs(sales / compute_seasonal_baseline(day) - 1)
            for day, sales in predicted.items()
        )
        < 0.02
    )
    assert predict_sales(daily_df.where(daily_df.day < DEFAULT_CUTOFF)) == predicted


def test_forecast_captures_seasonal_closure_regardless_of_length(spark):
    def forecast_october_mean(closed_days):
        days = [DEFAULT_CUTOFF - timedelta(n + 1) for n in range(3 * 365)]
        open_days = [
            day
            for day in days
            if not 0 <= (day - date(day.year, 9, 1)).days < closed_days
        ]
        daily_df = spark.createDataFrame(
            [(day, 100_000) for day in open_days], "day DATE, sales BIGINT"
        )
        rows = forecast_daily_series(
            daily_df, ["sales"], DEFAULT_CUTOFF, date(2025, 12, 31)
        ).collect()
        return mean(abs(row.predicted_sales) for row in rows if row.day.month == 10)

    assert forecast_october_mean(88) < 1000 and forecast_october_mean(92) < 1000


@pytest.mark.parametrize(
    ("degrees", "quantile"), [(1, 12.706), (4, 2.776), (30, 2.042)]
)
def test_confidence_interval_widens_for_small_samples(spark, degrees, quantile):
    uplift_df = spark.range(-1, 2, 2).selectExpr(
        f"{quantile} + id / 100 AS uplift",
        *("1 AS cart_count", "1 AS standard_error", "0 AS break_even_uplift"),
    )
    verdicts = uplift_df.selectExpr(verdict(str(degrees)), verdict("0")).collect()
    assert verdicts == [("unclear", "unclear"), ("pays", "unclear")]


def test_trial_uplift_compares_treatment_and_control_carts(spark, tmp_path):
    tables = Tables()
    camp = tables.product(100)
    care = tables.product(100)
    effective_id = tables.discount("Fixed", -20, [camp])
    ineffective_id = tables.discount("Fixed", -50, [care])
    groups = [
        (effective_id, camp, False, 70),
        (effective_id, camp, True, 40),
        (ineffective_id, care, False, 50),
    ]
    groups += [
        (ineffective_id, care, True, 50),
        (ineffective_id, care, None, 99),
        (5, camp, False, 10),
    ]
    for discount_id, product, is_withheld, num_billed in groups:
        for i in range(100):
            trial = {"cart_id": tables.cart([(product, 1)]), "is_withheld": is_withheld}
            for _ in range(1 + i % 2):
                tables.add("discount_trials", discount_id=discount_id, **trial)
                invoice_id = tables.invoice([], voided_id=None if i < num_billed else 1)
                tables.add(
                    "invoice_carts", invoice_id=invoice_id, cart_id=trial["cart_id"]
                )

    rows = measure_trial_uplift(spark, tables.write(tmp_path)).collect()
    actual = {
        r.discount_id: (r.cart_count, r.uplift, r.break_even_uplift, r.verdict)
        for r in rows
    }
    assert actual == {
        effective_id: (200, pytest.approx(0.3), pytest.approx(0.4 * 20 / 80), "pays"),
        ineffective_id: (200, 0, 0.5, "costs"),
        5: (100, None, None, "unclear"),
    }
