"""Test the models for accuracy on held-out dates and for leakage of future data."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.compare import assert_matches_sql, assert_tables_equal
from tests.rows import day, make_fill, make_df, position, values
from tradelake import closing
from tradelake.closing import CHURN_CUTOFF, LIQUIDATION_TRAINED_THROUGH
from tradelake.functions.utc import DAY, is_on_or_before_day
from tradelake.learning import queries
from tradelake.learning.churn import churn_scores
from tradelake.learning.liquidation import liquidation_scores
from tradelake.learning.segments import FEATURES, trader_segments
from tradelake.sources.reader import read_dataset
from tradelake.sources.sql import UNIQUE_FILLS_SQL, UNIQUE_PERP_FILLS_SQL


def compute_roc_auc(labels, scores):
    positives = scores[labels][:, None]
    negatives = scores[~labels]
    return ((positives > negatives) + (positives == negatives) / 2).mean()


def collect_labels_and_scores(df, *columns):
    return map(np.array, zip(*values(df, *columns)))


def test_churn_is_predicted_two_weeks_ahead(spark, large_sample_tables):
    predictions = closing.churn_model(spark, large_sample_tables)
    churned, scores = collect_labels_and_scores(
        predictions, "churned", "churn_probability"
    )
    assert compute_roc_auc(churned, scores) > 0.85
    assert scores.mean() == pytest.approx(churned.mean(), abs=0.05)


def test_churn_features_and_labels_match_sql_with_valid_probabilities(spark, tables):
    scores = closing.churn_model(spark, tables)
    expected_sql = f"""
        SELECT address AS trader, count(DISTINCT day) FILTER (day <= '2026-04-19') AS active_days,
               DATE '2026-04-19' - max(day) FILTER (day <= '2026-04-19') AS idle_days,
               NOT bool_or(day BETWEEN '2026-04-20' AND '2026-05-03') AS churned
        FROM ({UNIQUE_PERP_FILLS_SQL}) GROUP BY 1 HAVING active_days > 0"""
    assert_matches_sql(
        scores.filter("churn_probability BETWEEN 0 AND 1").drop("churn_probability"),
        tables,
        expected_sql,
    )


def test_future_fills_do_not_leak_into_churn_scores(spark, sample_tables):
    fills = read_dataset(spark, sample_tables, "perp_fills")
    as_of_scores = churn_scores(
        fills.filter(is_on_or_before_day(CHURN_CUTOFF)), CHURN_CUTOFF
    )
    assert_tables_equal(
        as_of_scores.drop("churned"), churn_scores(fills, CHURN_CUTOFF).drop("churned")
    )


@pytest.mark.parametrize(
    ("first_trade", "probability"), [("2026-04-18", 1 / 2), ("2026-03-01", 2 / 3)]
)
def test_insufficient_history_falls_back_to_smoothed_base_rate(
    spark, first_trade, probability
):
    scores = churn_scores(
        make_df(spark, "fills", [make_fill(1, "a", first_trade)]), CHURN_CUTOFF
    )
    assert values(scores, "churn_probability") == [probability]


def test_liquidations_are_predicted_on_held_out_dates(spark, large_sample_tables):
    predictions = closing.liquidation_model(spark, large_sample_tables)
    liquidated, scores = collect_labels_and_scores(
        predictions, "liquidated", "probability"
    )
    assert compute_roc_auc(liquidated, scores) > 0.9
    assert scores.mean() == pytest.approx(liquidated.mean(), rel=0.3)


def test_every_position_is_labelled_and_scored(spark, tables):
    scores = closing.liquidation_model(spark, tables)
    expected_sql = f"""
        SELECT DISTINCT date AS snapshot_date, "user" AS trader, market,
               EXISTS (FROM ({UNIQUE_FILLS_SQL}) WHERE is_liquidation AND address = p."user" AND coin = market
                       AND day = p.date + 1) AS liquidated
        FROM perp_snapshots p WHERE date BETWEEN '2026-04-13' AND '2026-05-02'"""
    assert_matches_sql(
        scores.filter("probability BETWEEN 0 AND 1").drop("probability"),
        tables,
        expected_sql,
    )


def test_future_data_does_not_leak_into_liquidation_scores(spark, sample_tables):
    snapshots, fills = (
        read_dataset(spark, sample_tables, name) for name in ("perp_snapshots", "fills")
    )
    train_end = LIQUIDATION_TRAINED_THROUGH
    as_of_date = LIQUIDATION_TRAINED_THROUGH + 2 * DAY
    full_data_scores = liquidation_scores(
        snapshots, fills, train_end, day("2026-05-02")
    ).filter(col("snapshot_date") <= as_of_date)
    as_of_inputs = snapshots.filter(col("date") <= as_of_date), fills.filter(
        is_on_or_before_day(as_of_date)
    )
    as_of_scores = liquidation_scores(*as_of_inputs, train_end, as_of_date)
    assert not as_of_scores.isEmpty()
    assert_tables_equal(
        as_of_scores.drop("liquidated"), full_data_scores.drop("liquidated")
    )


def test_identical_positions_with_different_labels_score_at_base_rate(spark):
    snapshots = [position(wallet, "2026-04-06") for wallet in "abcd"] + [
        position("e", "2026-04-08")
    ]
    fills = make_df(
        spark, "fills", [make_fill(1, "a", "2026-04-07", is_liquidation=True)]
    )
    scores = liquidation_scores(
        make_df(spark, "perp_snapshots", snapshots),
        fills,
        day("2026-04-06"),
        day("2026-04-08"),
    )
    assert values(scores, "probability") == pytest.approx([0.25], abs=0.01)


def test_segments_are_compact_clusters_ordered_by_volume(spark, sample_tables):
    rows = np.array(
        values(queries.trader_segments(spark, sample_tables), "segment", *FEATURES)
    )
    segments = rows[:, 0].astype(int) - 1
    points = (rows[:, 1:] - rows[:, 1:].mean(0)) / rows[:, 1:].std(0)
    assert set(segments) == set(range(5))
    centroids = np.array([points[segments == segment].mean(0) for segment in range(5)])
    assert list(centroids[:, 0]) == sorted(centroids[:, 0])
    assert (
        ((points[:, None] - centroids) ** 2).sum(2).argmin(1) == segments
    ).mean() > 0.95
    assert ((points - centroids[segments]) ** 2).sum() < 0.3 * (points**2).sum()


def test_segment_features_are_returned_unscaled(spark, awkward_tables):
    expected_sql = f"""
        SELECT address AS trader, ln(1 + abs(sum(value))) AS log_volume, ln(count(*)) AS log_trades,
               ln(count(DISTINCT day)) AS log_days, avg(crossed::INT) AS taker_ratio
        FROM ({UNIQUE_PERP_FILLS_SQL}) GROUP BY 1"""
    assert_matches_sql(
        queries.trader_segments(spark, awkward_tables).drop("segment"),
        awkward_tables,
        expected_sql,
    )


@pytest.mark.parametrize(
    ("prices", "segments"),
    [([], []), ([5], [1]), ([5, 5, 5], [1, 1, 1]), ([900, 5, 5], [2, 1, 1])],
)
def test_handles_fewer_distinct_feature_vectors_than_segments(spark, prices, segments):
    fills = make_df(
        spark,
        "fills",
        [
            make_fill(trade_id, str(trade_id), price=price)
            for trade_id, price in enumerate(prices)
        ],
    )
    assert [
        segment for _, segment in values(trader_segments(fills), "trader", "segment")
    ] == segments
