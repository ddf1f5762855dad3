"""Test identity resolution against a union-find reference and evaluate the models on unseen data."""

import random
from collections import Counter
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from shoplake.learning.anomalies import score_orders
from shoplake.learning.repeat_purchase import score_repeat_purchases
from shoplake.learning.segments import RFM_COLUMNS, segment_customers
from shoplake.operators.bronze import to_deliveries
from shoplake.operators.identity import build_identity_groups
from shoplake.operators.silver import silver_orders
from shoplake.queries import common, insights
from shoplake.sources.feeds import SHOP_FEEDS
from shoplake.sources.synthetic import SampleShop
from tests.rows import NOW, create_df, values

ORDERS_SCHEMA = (
    "customer_id bigint, order_date timestamp_ntz, subtotal_amount decimal(18,2)"
)


def union_find(accounts):
    parent = {account: account for account, _, _ in accounts}
    account_by_contact = {}

    def find_root(account):
        while parent[account] != account:
            account = parent[account]
        return account

    for account, email, mobile in accounts:
        for contact in (
            ("email", (email or "").strip().lower()),
            ("mobile", (mobile or "").strip()),
        ):
            if contact[1]:
                min_root, max_root = sorted(
                    (
                        find_root(account),
                        find_root(account_by_contact.setdefault(contact, account)),
                    )
                )
                parent[max_root] = min_root
    group_sizes = Counter(map(find_root, parent))
    return sorted(
        (account, find_root(account), group_sizes[find_root(account)])
        for account in parent
    )


def test_identity_groups_handle_long_chains_and_hot_keys(spark):
    rng = random.Random(7)
    ids = rng.sample(range(-500, 500), 700)
    chained_contacts = [
        (f"{n // 2}@shop.example", f"+999{(n + 1) // 2}") for n in range(300)
    ]
    shared_contacts = [(None, " 000 ")] * 150
    random_contacts = [
        (f" T{rng.randrange(150)}", f"t{rng.randrange(400)}") for _ in range(246)
    ]
    accounts = [
        (key, *contacts)
        for key, contacts in zip(
            ids,
            chained_contacts
            + shared_contacts
            + random_contacts
            + [("", " "), (None, None)] * 2,
        )
    ]
    groups_df = build_identity_groups(
        create_df(spark, "customer_id bigint, email string, mobile string", accounts)
    )
    assert values(groups_df) == union_find(accounts)


def test_identity_groups_match_union_find_on_sample_customers(spark, data_dir):
    accounts = (
        common.customers(spark, data_dir)
        .select("customer_id", "email", "mobile")
        .collect()
    )
    assert values(insights.customer_identity_groups(spark, data_dir)) == union_find(
        accounts
    )


def test_segments_are_compact_and_ordered_by_spend(spark, data_dir):
    customers_pdf = insights.customer_value_segments(spark, data_dir).toPandas()
    log_features = np.log1p(
        customers_pdf[list(RFM_COLUMNS)].astype(float).clip(lower=0)
    )
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled_features.groupby(customers_pdf.segment_no).mean()
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    labels = customers_pdf.segment_no.to_numpy() - 1
    assert (
        list(centroids.index) == [1, 2, 3, 4]
        and centroids.total_spent.is_monotonic_decreasing
    )
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(labels)), labels].sum()
        <= 0.55 * (scaled_features**2).to_numpy().sum()
    )


@pytest.mark.parametrize("customers", [0, 1, 3])
def test_identical_customers_share_one_segment(spark, customers):
    orders_df = create_df(
        spark,
        ORDERS_SCHEMA,
        [(n, "2024-01-01", -5) for n in range(customers)] + [(None, "2024-01-01", 1)],
    )
    assert (
        values(segment_customers(orders_df, NOW.date()), "segment_no")
        == [1] * customers
    )


def area_under_curve(scores, labels):
    positive_count = labels.sum()
    return (
        (
            pd.Series(scores).rank()[labels].sum()
            - positive_count * (positive_count + 1) / 2
        )
        / positive_count
        / (~labels).sum()
    )


def test_scores_predict_next_quarter_without_data_leakage(spark, data_dir):
    scored_pdf = (
        insights.repeat_purchase_scores(spark, data_dir)
        .toPandas()
        .set_index("customer_id")
    )
    baseline_auc = max(
        area_under_curve(heuristic, scored_pdf.ordered_again)
        for heuristic in (scored_pdf.past_orders, -scored_pdf.recency_days)
    )
    assert scored_pdf.score.between(0, 1).all()
    assert (
        area_under_curve(scored_pdf.score, scored_pdf.ordered_again)
        >= baseline_auc - 0.02
    )
    past_orders_df = common.before(
        common.orders(spark, data_dir), common.LAST_QUARTER, "order_date"
    )
    scores_without_holdout = dict(
        score_repeat_purchases(past_orders_df, common.LAST_QUARTER.date())
        .select("customer_id", "score")
        .collect()
    )
    assert scores_without_holdout == pytest.approx(scored_pdf.score.to_dict(), abs=1e-9)


def test_scores_are_computed_without_training_history(spark):
    purchases = [
        (1, "2024-09-01"),
        (2, "2024-09-01"),
        (2, "2024-09-30"),
        (2, "2024-12-31"),
    ]
    orders_df = create_df(
        spark,
        ORDERS_SCHEMA,
        [(customer_id, order_date, 1) for customer_id, order_date in purchases],
    )
    one_time_buyer, repeat_buyer = values(
        score_repeat_purchases(orders_df, date(2024, 10, 1))
    )
    assert (one_time_buyer[:4], repeat_buyer[:4]) == (
        (1, 1, 30, False),
        (2, 2, 1, True),
    )
    assert 0 < one_time_buyer[4] < repeat_buyer[4] < 1


def test_injected_anomalies_are_detected_with_reasons(spark):
    total = F.col("total_amount")
    tax_and_shipping = F.col("tax_amount") + F.col("shipping_cost")
    # Synthetic errors injected for this test, keyed by order ID.
    anomalies = {
        1: {"total_amount": total * 100},
        2: {"created_at": F.lit("1970-01-01").cast("timestamp_ntz")},
        3: {"tax_amount": F.lit(0), "total_amount": total - F.col("tax_amount")},
        4: {"discount_amount": F.col("amount"), "total_amount": tax_and_shipping},
        5: {"total_amount": F.lit(None), "created_at": F.lit(None)},
    }
    sample_df = SampleShop(spark, NOW, order_count=3000).orders()
    deliveries_df = to_deliveries(sample_df, SHOP_FEEDS["orders"], F.col("id"), NOW)
    for order_id, overrides in anomalies.items():
        deliveries_df = deliveries_df.withColumns(
            {
                name: F.when(F.col("id") == order_id, value).otherwise(F.col(name))
                for name, value in overrides.items()
            }
        )
    scored_df = score_orders(silver_orders(deliveries_df, NOW))
    assert scored_df.where("anomaly_score >= 0").count() == 3000
    assert values(scored_df.where("is_anomaly"), "order_id", "reason") == [
        (1, "total_unexplained"),
        (2, "age_when_loaded"),
        (3, "tax_rate"),
        (4, "discount_rate"),
    ]


def test_invalid_sample_orders_are_flagged_and_anomaly_rate_is_low(spark, data_dir):
    scored_df = insights.order_anomaly_detection(spark, data_dir).join(
        common.orders(spark, data_dir), "order_id"
    )
    assert set(
        values(
            scored_df.where("total_amount < 0 OR year(order_date) IN (1970, 2042)"),
            "is_anomaly",
        )
    ) == {True}
    assert scored_df.where("is_anomaly").count() < 0.03 * scored_df.count()
