"""Tests that the ML models outperform simple baselines on held-out orders."""

from datetime import datetime

import numpy as np
import pytest

from tests.helpers import bag, collect_rows, run_sql
from tillhouse.plans.learning import jobs
from tillhouse.specs import load_spec


def area_under_curve(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def purchases(data_dir, date_predicate):
    """Return the set of products each customer bought on dates matching the SQL predicate."""
    query = f"""SELECT customer_id, list(product_id)
        FROM ({load_spec("order_lines")}) WHERE product_id IS NOT NULL AND order_date {date_predicate}
        GROUP BY ALL"""
    return {
        customer: set(products)
        for customer, products in collect_rows(run_sql(data_dir, query))
    }


def collect_validated_recommendations(spark, data_dir):
    """Return each customer's recommended products after checking count, eligibility and order."""
    recs = {}
    for customer, *entry in sorted(
        collect_rows(jobs.product_recommendations(spark, data_dir))
    ):
        recs.setdefault(customer, []).append(entry)
    purchased = purchases(data_dir, "< '2026-08-01'")
    sold = set().union(*purchased.values())
    assert recs.keys() == {
        customer for customer, products in purchased.items() if products != sold
    }
    for customer, entries in recs.items():
        ranks, products, scores = zip(*entries)
        assert ranks == tuple(range(1, min(10, len(sold - purchased[customer])) + 1))
        assert len(set(products) & sold - purchased[customer]) == len(products)
        assert list(scores) == sorted(scores, reverse=True)
    return {
        customer: {product for _, product, _ in entries}
        for customer, entries in recs.items()
    }


def test_segments_have_lower_inertia_than_spend_quintiles(spark, larger_sample_dir):
    customers = (
        jobs.customer_segments(spark, larger_sample_dir).toPandas().sort_values("spend")
    )
    log_rfm = np.log1p(customers[["recency_days", "orders", "spend"]].to_numpy(float))
    features = (log_rfm - log_rfm.mean(axis=0)) / log_rfm.std(axis=0)
    segments = customers.segment.to_numpy()
    assert set(segments) == set(range(5))

    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(5)]
    )
    nearest = ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    baseline_inertia = sum(
        group.var(axis=0).sum() * len(group) for group in np.array_split(features, 5)
    )
    assert (nearest == segments).mean() >= 0.95
    assert ((features - centroids[segments]) ** 2).sum() < baseline_inertia


def test_reorder_probabilities_meet_baseline_auc_and_are_calibrated(
    spark, larger_sample_dir
):
    history_sql = f"""
        SELECT customer_id, max(order_date) FILTER (order_date < '2026-07-01') AS latest,
               bool_or(order_date >= '2026-07-01' AND order_date < '2026-08-30') AS came_back
        FROM ({load_spec("staged_orders")}) GROUP BY ALL HAVING latest IS NOT NULL"""
    scores = jobs.repeat_purchase_scores(spark, larger_sample_dir).toPandas()
    customers = scores.merge(
        run_sql(larger_sample_dir, history_sql).to_pandas(), how="outer"
    )
    assert customers.reordered.equals(customers.came_back)

    recency_auc = area_under_curve(customers.latest, customers.reordered)
    assert area_under_curve(customers.probability, customers.reordered) >= recency_auc
    assert customers.probability.mean() == pytest.approx(
        customers.reordered.mean(), abs=0.1
    )


def test_recommendation_hit_rate_beats_popularity_baseline(spark, larger_sample_dir):
    train = purchases(larger_sample_dir, "< '2026-08-01'")
    holdout = purchases(larger_sample_dir, ">= '2026-08-01'")
    buyer_counts = bag([product for products in train.values() for product in products])
    ranked = sorted(buyer_counts, key=lambda product: (-buyer_counts[product], product))
    baseline = {
        customer: [p for p in ranked if p not in seen][:10]
        for customer, seen in train.items()
    }

    def count_hits(recs):
        return sum(
            not holdout.get(customer, set()).isdisjoint(recs[customer])
            for customer in recs
        )

    assert count_hits(
        collect_validated_recommendations(spark, larger_sample_dir)
    ) >= 1.2 * count_hits(baseline)


def test_recommends_fewer_than_ten_when_few_candidates_remain(spark, messy_dir):
    assert (
        min(map(len, collect_validated_recommendations(spark, messy_dir).values())) < 10
    )


def test_forecast_beats_seasonal_naive_baseline(spark, larger_sample_dir):
    daily_sql = f"""SELECT category, order_date::DATE - DATE '2026-08-10', sum(amount)::DOUBLE
        FROM ({load_spec("sales")}) GROUP BY ALL"""
    revenue = {
        row[:2]: row[2] for row in collect_rows(run_sql(larger_sample_dir, daily_sql))
    }
    categories = {
        category for category, offset in revenue if category is not None and offset < 0
    }
    forecast_rows = jobs.category_revenue_forecast(spark, larger_sample_dir).collect()
    assert len(forecast_rows) == 14 * len(categories)

    model_error = naive_error = 0
    for category, forecast_date, forecast, actual in forecast_rows:
        offset = forecast_date.day - 10
        assert float(actual) == pytest.approx(revenue.get((category, offset), 0))
        assert forecast >= 0
        model_error += abs(forecast - float(actual))
        naive_error += abs(revenue.get((category, offset % 7 - 7), 0) - float(actual))
    assert model_error < naive_error


@pytest.mark.parametrize(
    ("job", "cutoff"),
    [
        (jobs.repeat_purchase_scores, datetime(2026, 7, 1)),
        (jobs.category_revenue_forecast, datetime(2026, 8, 10)),
    ],
)
def test_orders_after_cutoff_do_not_leak_into_predictions(
    spark, sample_dir, job, cutoff
):
    def get_predictions(**kwargs):
        return {
            row[:-2]: row[-2] for row in collect_rows(job(spark, sample_dir, **kwargs))
        }

    assert get_predictions(now=cutoff) == pytest.approx(get_predictions())


def test_orders_after_cutoff_do_not_leak_into_recommendations(spark, sample_dir):
    def get_scores(**kwargs):
        rows = collect_rows(jobs.product_recommendations(spark, sample_dir, **kwargs))
        return {row[:-1]: row[-1] for row in rows}

    assert get_scores(now=datetime(2026, 8, 1)) == pytest.approx(get_scores())


@pytest.mark.parametrize(
    "job",
    [
        jobs.customer_segments,
        jobs.repeat_purchase_scores,
        jobs.category_revenue_forecast,
    ],
)
def test_messy_orders_produce_no_nulls(spark, messy_dir, job):
    result = job(spark, messy_dir).toPandas()
    assert len(result) > 0 and result.notna().all(axis=None)


@pytest.mark.parametrize(
    "job",
    [
        jobs.customer_segments,
        jobs.repeat_purchase_scores,
        jobs.product_recommendations,
        jobs.category_revenue_forecast,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert collect_rows(job(spark, empty_dir)) == []
