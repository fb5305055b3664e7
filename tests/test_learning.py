"""Tests for ML model quality on held-out data and for temporal data leakage."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support.costs import costs
from tests.support.tables import create_df, make_order_line, shop, values
from tests.support.twins import assert_same_rows, run_reference_query
from tillhouse.learning import (
    demand,
    product_types,
    propensity,
    recommendations,
    segments,
)
from tillhouse.models.warehouse import Warehouse
from tillhouse.sources.scratch import materialize


@pytest.fixture(scope="module")
def marts(spark, large_source) -> Warehouse:
    source_warehouse = Warehouse.open(spark, large_source)
    sales_columns = (
        "order_number",
        "order_date",
        "customer_email",
        "product_key",
        "quantity",
    )
    return Warehouse.of(
        {
            "fct_orders": materialize(source_warehouse["fct_orders"]),
            "dim_products_historical": materialize(
                source_warehouse["dim_products_historical"]
            ),
            "sold_lines": materialize(
                source_warehouse["sold_lines"].select(*sales_columns)
            ),
        }
    )


def area_under_roc(predictions, label_column: str) -> float:
    positives = predictions[label_column].sum()
    negatives = (~predictions[label_column]).sum()
    rank_sum = predictions.score.rank()[predictions[label_column]].sum()
    return (rank_sum - positives * (positives + 1) / 2) / (positives * negatives)


def to_pandas_by_key(df, key: str):
    return df.toArrow().to_pandas().set_index(key, verify_integrity=True).sort_index()


def test_clusters_are_compact_and_non_empty(spark, sample_source):
    clustered_df = segments.customer_behavior_clusters(spark, sample_source)
    customers = to_pandas_by_key(clustered_df, "customer_email")
    log_features = np.log1p(
        customers[["recency_days", "order_count", "spend"]].astype(float).clip(lower=0)
    )
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled_features.groupby(customers.cluster_id).mean()
    distances = ((scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_distances = distances[
        np.arange(len(scaled_features)), customers.cluster_id
    ]

    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert assigned_distances.sum() <= 0.35 * (scaled_features**2).to_numpy().sum()
    assert (assigned_distances == distances.min(axis=1)).mean() >= 0.95
    rfm_df = clustered_df.drop("cluster_id")
    assert_same_rows(
        rfm_df,
        run_reference_query(sample_source, "customer_rfm_segments").select(
            rfm_df.columns
        ),
    )


def test_clustering_handles_fewer_distinct_customers_than_clusters(spark):
    rows = [(3, 1, -5.0), (3, 1, 0.0), (3, 1, 80.0)]
    customers_df = create_df(
        spark, "recency_days int, order_count bigint, spend double", rows
    )
    refunded, free, paying = (
        row[-1] for row in values(segments.assign_behavior_clusters(customers_df))
    )
    assert refunded == free != paying


def test_repeat_scores_meet_auc_threshold_and_ignore_future_orders(marts):
    orders_df = marts["fct_orders"]
    predictions = to_pandas_by_key(
        propensity.predict_repeat_purchases(orders_df), "customer_email"
    )
    assert area_under_roc(predictions, "ordered_again") >= 0.72
    assert abs(predictions.score.mean() - predictions.ordered_again.mean()) <= 0.07

    history_df = orders_df.where("created_at_ts < TIMESTAMP '2025-07-01 00:00:00Z'")
    history_predictions = to_pandas_by_key(
        propensity.predict_repeat_purchases(history_df), "customer_email"
    )
    assert not history_predictions.ordered_again.any()
    assert np.allclose(history_predictions.score, predictions.score, atol=1e-6)


def test_refund_scores_meet_auc_threshold_and_ignore_post_checkout_columns(marts):
    orders_df = marts["fct_orders"]
    predictions = to_pandas_by_key(
        propensity.predict_refunds(orders_df), "order_number"
    )
    assert area_under_roc(predictions, "refunded") >= 0.68
    assert abs(predictions.score.mean() - predictions.refunded.mean()) <= 0.03

    is_before_cutoff = F.expr("created_at_ts < TIMESTAMP '2025-01-01 00:00:00Z'")
    post_checkout_columns = (
        "refunded_amount",
        "financial_status",
        "fulfillment_status",
        "tags",
        "paid_at_ts",
    )
    masked_df = orders_df.withColumns(
        {name: F.when(is_before_cutoff, F.col(name)) for name in post_checkout_columns}
    )
    assert np.allclose(
        to_pandas_by_key(propensity.predict_refunds(masked_df), "order_number").score,
        predictions.score,
    )


def test_scores_fall_back_to_smoothed_rate_without_both_classes(spark):
    lines = [
        make_order_line("#1", email="a@x.example"),
        make_order_line(
            "#2",
            email="a@x.example",
            created_at="2025-06-30 20:00:00 -0400",
            refunded_amount="1",
        ),
    ]
    orders_df = shop(spark, shopify_orders=lines)["fct_orders"]
    assert values(propensity.predict_repeat_purchases(orders_df)) == [
        ("a@x.example", 1, True, 1 / 3)
    ]
    assert values(propensity.predict_refunds(orders_df)) == [("#2", True, 1 / 3)]


@pytest.mark.parametrize(
    "job", [propensity.repeat_purchase_scores, propensity.refund_risk_scores]
)
def test_scores_are_probabilities_on_edge_case_orders(spark, awkward_source, job):
    scores = [row.score for row in job(spark, awkward_source).collect()]
    assert scores and all(0 <= score <= 1 for score in scores)


def test_forecast_beats_both_baselines_without_leakage(marts):
    sales_df = marts["sold_lines"]
    products_df = marts["dim_products_historical"]
    forecast_df = demand.forecast_demand(sales_df, products_df)
    predictions = forecast_df.toArrow().to_pandas()
    absolute_error = (predictions.forecast_units - predictions.actual_units).abs().sum()
    assert (
        absolute_error
        < (predictions.baseline_units - predictions.actual_units).abs().sum()
    )
    assert absolute_error < predictions.actual_units.abs().sum()

    history_forecast_df = demand.forecast_demand(
        sales_df.where(sales_df.order_date < demand.FORECAST_START), products_df
    )
    assert_same_rows(
        history_forecast_df.drop("actual_units"), forecast_df.drop("actual_units")
    )


def test_forecast_covers_families_sold_in_prior_year(spark, awkward_source):
    units_by_family = defaultdict(Counter)
    for sale in run_reference_query(awkward_source, "family_order_lines").to_pylist():
        if sale["product_family_key"] is not None and sale["order_date"]:
            units_by_family[sale["product_family_key"]][
                f"{sale['order_date']:%Y-%m}"
            ] += (sale["quantity"] or 0)
    expected = [
        (family, month, monthly_units[month], sum(prior_year_units) / 12)
        for family, monthly_units in units_by_family.items()
        if (
            prior_year_units := [
                n
                for sale_month, n in monthly_units.items()
                if "2024-10" <= sale_month <= "2025-09"
            ]
        )
        for month in ("2025-10", "2025-11", "2025-12")
    ]
    rows = values(demand.family_demand_forecast(spark, awkward_source))
    assert [
        (family, f"{month:%Y-%m}", *units) for family, month, *units, _ in rows
    ] == sorted(expected)
    assert all(0 <= row[-1] < float("inf") for row in rows)


def test_product_types_are_learned_from_training_split_only(marts):
    families_df = marts["dim_product_families"]
    predictions = to_pandas_by_key(
        product_types.infer_types(families_df), "product_family_key"
    )
    train, test = (
        predictions[predictions.data_split == split] for split in ("train", "test")
    )
    assert (test.predicted_type == test.product_type).mean() >= 0.75
    assert set(predictions.predicted_type) <= set(train.product_type)

    is_test = F.col("product_family_key").isin(list(test.index))
    altered_df = families_df.withColumns(
        {
            "product_type": F.when(is_test, "leak").otherwise(F.col("product_type")),
            "family_name": F.upper("family_name"),
        }
    )
    altered_predictions = to_pandas_by_key(
        product_types.infer_types(altered_df), "product_family_key"
    )
    assert altered_predictions.predicted_type.equals(predictions.predicted_type)


def test_out_of_vocabulary_names_fall_back_to_majority_class(spark):
    schema = "product_family_key string, family_name string, product_type string"
    labeled = [("b", "Red Cap", "hat"), ("c", "Blue Cap", "hat"), ("d", "Tee", "shirt")]
    unlabeled = [("x", "★", None), ("y", "Mystery", None)]
    for rows, expected in ((labeled + unlabeled, "hat"), (unlabeled, None)):
        predictions_df = product_types.infer_types(create_df(spark, schema, rows))
        assert (
            values(predictions_df.where("data_split = 'unlabeled'"), "predicted_type")
            == [(expected,)] * 2
        )


@pytest.mark.parametrize("source", ["awkward_source", "sample_source"])
def test_recommendations_are_complete_exclude_purchases_and_beat_best_sellers(
    request, spark, source
):
    source_dir = request.getfixturevalue(source)
    history = defaultdict(set)
    holdout = defaultdict(set)
    for sale in run_reference_query(source_dir, "family_order_lines").to_pylist():
        if (
            sale["customer_email"]
            and sale["order_date"]
            and sale["product_family_key"] is not None
        ):
            split = (
                history if sale["order_date"] < recommendations.HISTORY_END else holdout
            )
            split[sale["customer_email"]].add(sale["product_family_key"])
    buyer_counts = Counter(
        family for families in history.values() for family in families
    )
    best_sellers = sorted(
        buyer_counts, key=lambda family: (-buyer_counts[family], family)
    )

    recommendations_by_email = defaultdict(list)
    for email, *recommendation in values(
        recommendations.family_recommendations(spark, source_dir)
    ):
        recommendations_by_email[email].append(recommendation)

    assert recommendations_by_email.keys() == history.keys()
    hits = baseline_hits = 0
    for email, customer_recommendations in recommendations_by_email.items():
        ranks, families, scores = zip(*customer_recommendations)
        candidates = [family for family in best_sellers if family not in history[email]]
        assert ranks == (1, 2, 3, 4, 5) and list(scores) == sorted(scores, reverse=True)
        assert len(set(families) & set(candidates)) == 5
        hits += bool(holdout[email] & set(families))
        baseline_hits += bool(holdout[email] & set(candidates[:5]))
    assert hits > baseline_hits or source == "awkward_source"


def test_recommends_remaining_families_when_few_are_unpurchased(spark):
    purchases = {"all": "abcdefgh", "most": "abcdef", "none-in-common": "h"}
    lines = [
        make_order_line(f"#{email}", sku, email=email)
        for email, skus in purchases.items()
        for sku in skus
    ]
    warehouse = shop(spark, shopify_orders=lines)
    sales_df = warehouse["sold_lines"]
    products_df = warehouse["dim_products_historical"]
    recommendations_df = recommendations.recommend_families(sales_df, products_df)
    pairs = values(recommendations_df, "customer_email", "product_family_key")
    assert pairs[:2] == [("most", "g"), ("most", "h")]
    assert [email for email, _ in pairs[2:]] == ["none-in-common"] * 5


def test_candidates_are_not_shuffled_and_heavy_buyers_get_same_recommendations(
    spark, monkeypatch
):
    purchases = {
        (customer, customer * step % 61)
        for customer in range(150)
        for step in (1, 7, 11)
    }
    warehouse = shop(
        spark,
        shopify_orders=[
            make_order_line(f"#{customer}", f"k{sku}", email=f"c{customer}")
            for customer, sku in sorted(purchases)
        ],
    )
    sales_df, products_df = (
        materialize(warehouse[name])
        for name in ("sold_lines", "dim_products_historical")
    )

    recommendations_df = recommendations.recommend_families(sales_df, products_df)
    with costs(spark) as metrics:
        rows = values(recommendations_df.drop("score"))
    assert len(rows) == 5 * 150
    assert 0 < metrics["shuffled_rows"] < 15 * 150

    monkeypatch.setattr(recommendations, "LISTED_FAMILIES", 2)
    assert (
        values(recommendations.recommend_families(sales_df, products_df).drop("score"))
        == rows
    )


def test_purchases_take_three_shuffles_when_buyers_and_families_exceed_broadcast_threshold(
    spark,
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "2k")
    num_customers, purchases_per_customer = 400, 100
    sales_df = session.range(num_customers * purchases_per_customer).selectExpr(
        f"md5(string(id div {purchases_per_customer})) AS customer_email",
        "concat('SKU|', md5(string(id % 401))) AS product_key",
        "date_sub(DATE '2025-06-30', int(id % 89)) AS order_date",
    )
    products_df = create_df(
        session,
        "product_key string, sku string, product_name string",
        [("SKU|tee", "TEE", "Tee")],
    )
    with costs(spark) as metrics:
        assert (
            len(recommendations.recommend_families(sales_df, products_df).collect())
            == 5 * num_customers
        )
    assert 0 < metrics["shuffled_rows"] < 4 * num_customers * purchases_per_customer


def test_top_k_rankings_are_exact_for_each_cluster(spark):
    num_factors = recommendations.NUM_LATENT_FACTORS
    item_factors = {f"k{i:03}": float(i * 7 % 41 - 20) for i in range(200)}
    families_df = create_df(
        spark,
        "product_family_key string, heat_share double, freshness double, traits array<double>",
        [
            (key, 0.0, 1.0, [factor] * num_factors)
            for key, factor in item_factors.items()
        ],
    )
    cluster_specs = [(0, 1.0, 7), (1, -1.0, 163), (2, 0.0, 3), (3, 1.0, 500)]
    clusters_df = create_df(
        spark,
        "taste int, likes array<double>, depth long",
        [
            (cluster_id, [weight] * num_factors, top_k)
            for cluster_id, weight, top_k in cluster_specs
        ],
    )
    expected = [
        (cluster_id, rank, key)
        for cluster_id, weight, top_k in cluster_specs
        for rank, key in enumerate(
            sorted(item_factors, key=lambda key: (-weight * item_factors[key], key))[
                :top_k
            ],
            1,
        )
    ]
    assert (
        values(
            recommendations._rank_families_by_cluster(families_df, clusters_df),
            "taste",
            "rank",
            "product_family_key",
        )
        == expected
    )
