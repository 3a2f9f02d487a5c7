"""Evaluate models against held-out outcomes and simple baselines, and check exact models against brute force."""

import random
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from tests.shops import make_edge_case_shop, line, write_shop
from tests.support import query_rows, rows, run_concurrently
from tillbook.learning import CUTOFF, queries, recommendations
from tillbook.learning.next_quarter import customer_value
from tillbook.model.tables import Shop
from tillbook.registry import discover_queries

# For each predictive query, the columns that must depend only on data before the cutoff.
PREDICTION_COLUMNS = {
    "churn_probability": ["customer_id", "recency_days", "churn_probability"],
    "predict_customer_value": ["customer_id", "previous_revenue", "predicted_revenue"],
    "recommend_products": ["customer_id", "recommendation_rank", "product_sku"],
    "forecast_category_revenue": [
        "product_category",
        "forecast_date",
        "naive_revenue",
        "forecast_revenue",
    ],
}
MODELS = [
    *PREDICTION_COLUMNS,
    "customer_segments",
    "project_customer_activity",
    "marketing_attribution",
]
NEXT_QUARTER_FILTER = "transaction_date BETWEEN '2020-10-01' AND '2020-12-31'"


@pytest.fixture(scope="module")
def results_on(spark):
    """Provide model results as pandas DataFrames. The first request for a folder runs and caches all models."""
    cache = {}

    def get_result(folder, model_name):
        if folder not in cache:
            cache[folder] = run_concurrently(
                spark,
                lambda session, model: discover_queries()[model](
                    session, folder
                ).toArrow(),
                MODELS,
            )
        return cache[folder][model_name].result().to_pandas()

    return get_result


@pytest.fixture(scope="module")
def young_dir(tmp_path_factory):
    """A shop with too little training data: its customers are all alike and have less than a quarter of history."""
    sales = [line(customer, customer, "9/30/2020", sku=customer) for customer in "abc"]
    return write_shop(tmp_path_factory.mktemp("young"), online_sales=sales)


@pytest.fixture(scope="module")
def lapsed_dir(tmp_path_factory):
    """A shop whose only customer has a single negative-revenue order, long before the cutoff."""
    return write_shop(
        tmp_path_factory.mktemp("lapsed"), online_sales=[line("o1", quantity=-1)]
    )


@pytest.fixture(
    params=["medium_dir", "awkward_dir", "young_dir", "lapsed_dir", "empty_dir"]
)
def folder(request):
    return request.getfixturevalue(request.param)


def to_sorted_rows(pdf, *columns):
    return sorted(pdf[list(columns)].itertuples(index=False, name=None))


def aggregate_existing_customers(folder, agg_exprs):
    having = f"min(transaction_date) < '{CUTOFF}'"
    return sorted(
        query_rows(
            folder,
            f"SELECT customer_id, {agg_exprs} FROM dated_customer_orders GROUP BY 1 HAVING {having}",
        )
    )


def test_churn_model_matches_recency_auc_and_beats_base_rate(results_on, medium_dir):
    scored = results_on(medium_dir, "churn_probability")

    def compute_auc(score):
        num_churned = scored.churned.sum()
        return (score.rank()[scored.churned].mean() - (num_churned + 1) / 2) / (
            len(scored) - num_churned
        )

    assert (
        compute_auc(scored.churn_probability) >= compute_auc(scored.recency_days) - 0.02
    )
    assert (
        (scored.churn_probability - scored.churned) ** 2
    ).mean() <= 0.85 * scored.churned.var(ddof=0)


def test_predicted_value_beats_mean_baseline_and_identifies_top_customers(
    results_on, medium_dir
):
    scored = (
        results_on(medium_dir, "predict_customer_value")
        .set_index("customer_id")
        .sort_index()
        .astype(float)
    )
    actual = scored.actual_revenue

    def sum_top_quintile_revenue(column):
        return scored.nlargest(len(scored) // 5, column).actual_revenue.sum()

    assert (scored.predicted_revenue - actual).abs().mean() < (
        actual.mean() - actual
    ).abs().mean()
    assert 0.5 <= scored.predicted_revenue.sum() / actual.sum() <= 2
    assert sum_top_quintile_revenue(
        "predicted_revenue"
    ) >= 0.9 * sum_top_quintile_revenue("previous_revenue")


def test_predicted_value_is_robust_to_resellers_and_outlier_orders(spark, medium_dir):
    orders_df = Shop(spark, medium_dir).orders()
    outliers_df = spark.range(73_101).selectExpr(
        "string(-id) AS transaction_id",
        "IF(id = 0, 'one giant order', 'reseller') AS customer_id",
        "date_add(DATE '2019-01-01', int(IF(id = 0, 600, id % 731))) AS transaction_date",
        "CAST(IF(id = 0, 1e7, 50) AS DECIMAL(18,2)) AS order_revenue",
        "false AS is_customer_id_conflicted",
    )
    scored = (
        customer_value(orders_df.unionByName(outliers_df))
        .toPandas()
        .set_index("customer_id")
        .astype(float)
    )
    reseller = scored.loc["reseller"]
    other_totals = scored.drop("reseller").sum()
    assert reseller.predicted_revenue == pytest.approx(reseller.actual_revenue, rel=0.1)
    assert 0.5 <= other_totals.predicted_revenue / other_totals.actual_revenue <= 2


def test_segments_have_low_within_cluster_variance(results_on, medium_dir):
    segments = results_on(medium_dir, "customer_segments")
    log_features = np.log1p(
        segments[["recency_days", "frequency", "monetary"]].astype(float).clip(lower=0)
    )
    points = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = points.groupby(segments.segment).mean()
    distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert len(centroids) == 5 and centroids.monetary.is_monotonic_increasing
    assert (distances.argmin(axis=1) == segments.segment).mean() >= 0.95
    assert (
        distances[np.arange(len(segments)), segments.segment].sum()
        <= 0.35 * (points**2).to_numpy().sum()
    )


def query_purchases(folder, date_filter):
    products_by_customer = defaultdict(set)
    query = f"""SELECT orders.customer_id, product_sku FROM dated_customer_orders AS orders
        JOIN stg_online_sales AS sold ON orders.transaction_id IS NOT DISTINCT FROM sold.transaction_id
        WHERE product_sku IS NOT NULL AND orders.{date_filter}"""
    for customer, product in query_rows(folder, query):
        products_by_customer[customer].add(product)
    return products_by_customer


def test_recommendations_match_brute_force_top_k(
    spark, shop_of, as_on_a_cluster, monkeypatch
):
    rng, base_affinity = random.Random(5), 0.001
    category_by_sku = {
        f"p{n}": rng.choice(["Garden", "Garden", "Toys", None]) for n in range(300)
    }
    purchases = {
        str(size): rng.sample(sorted(category_by_sku), size)
        for size in [*range(1, 30), 250, 295, 300]
    }
    sales = [
        line(customer, customer, sku=sku, product_category=category_by_sku[sku])
        for customer in purchases
        for sku in purchases[customer]
    ]
    buyer_counts = Counter(sku for products in purchases.values() for sku in products)
    category_totals = Counter(category_by_sku[sku] for sku in buyer_counts.elements())

    def get_top_skus(products):
        category_counts = Counter(category_by_sku[sku] for sku in products)
        affinity = {
            category: category_counts[category] / category_totals[category]
            + base_affinity
            for category in category_totals
        }
        return sorted(
            buyer_counts.keys() - products,
            key=lambda sku: (-buyer_counts[sku] * affinity[category_by_sku[sku]], sku),
        )[:10]

    monkeypatch.setattr(
        recommendations, "_shop_taste", lambda purchases_df: base_affinity
    )
    assert rows(
        queries.recommend_products(spark, shop_of(online_sales=sales).folder)
    ) == sorted(
        (customer, rank, sku, False)
        for customer, products in purchases.items()
        for rank, sku in enumerate(get_top_skus(products), 1)
    )


def test_forecast_beats_seasonal_naive_baseline(results_on, medium_dir):
    revenues = (
        results_on(medium_dir, "forecast_category_revenue")
        .filter(like="revenue")
        .astype(float)
    )
    errors = revenues.sub(revenues.actual_revenue, axis=0).abs().sum()
    assert errors.forecast_revenue <= 0.95 * errors.naive_revenue


def test_forecast_preserves_weekly_seasonality_and_ignores_outlier_day(spark, shop_of):
    open_days = [
        day
        for day in pd.date_range("2019-01-01", "2020-10-28")
        if day.day_name() != "Sunday"
    ]
    sales = [line("o", day=f"{day:%m/%d/%Y}", price="100") for day in open_days]
    folder = shop_of(
        online_sales=[*sales, line("o", day="9/28/2020", price="1000000")]
    ).folder
    forecast_df = queries.forecast_category_revenue(spark, folder)
    for actual, forecast in rows(forecast_df, "actual_revenue", "forecast_revenue"):
        assert forecast == pytest.approx(float(actual), abs=5)


@pytest.fixture(scope="module")
def other_future_dir(tmp_path_factory):
    """The edge-case shop with many extra sales on or after the cutoff."""
    tables = make_edge_case_shop(seed=1)
    tables["online_sales"] += [
        line(f"later {n}", str(n % 40), f"10/{1 + n % 9}/2020", "G", "999")
        for n in range(200)
    ]
    return write_shop(tmp_path_factory.mktemp("future"), **tables)


@pytest.mark.parametrize("name", PREDICTION_COLUMNS)
def test_future_data_does_not_leak_into_predictions(
    results_on, awkward_dir, other_future_dir, name
):
    columns = PREDICTION_COLUMNS[name]
    baseline = results_on(awkward_dir, name).sort_values(columns[:2], ignore_index=True)
    with_extra_sales = results_on(other_future_dir, name).sort_values(
        columns[:2], ignore_index=True
    )
    assert not baseline.equals(with_extra_sales)
    pd.testing.assert_frame_equal(baseline[columns], with_extra_sales[columns])


def test_collinear_channels_get_no_attribution(spark, shop_of):
    days = [f"1/{day}/2019" for day in range(1, 29)]
    shop = shop_of(
        online_sales=[
            line(day, day=day, price=str(n**3 % 17)) for n, day in enumerate(days)
        ],
        marketing_spend=[
            (day, str(n * n), str(3 * n * n)) for n, day in enumerate(days)
        ],
    )
    assert (
        rows(
            queries.marketing_attribution(spark, shop.folder),
            "days_used",
            "revenue_per_spend",
        )
        == [(28, None)] * 2
    )
