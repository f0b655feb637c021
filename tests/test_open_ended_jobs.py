"""Test jobs with no single exact result using brute force, round trips or holdout accuracy."""

import json
import math
import random
import string
from bisect import bisect_left, bisect_right
from datetime import UTC, datetime, time, timedelta
from itertools import accumulate

import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from snapwake import Layout
from snapwake.booktrade import consumers, estimates, identity
from snapwake.booktrade.shared_sql import (
    BOOK_COLUMNS,
    OFFER_DIFF_CTES,
    parse_price_cents,
    build_unique_books_cte,
)
from snapwake.operators.series import RUN, ExtractSeries
from snapwake.plans.key_sketches import KeySketches
from tests.awkward_tables import generate_edge_case_rows, write_tables
from tests.support import bag, connect, day, brute_force_similar_pairs


@pytest.fixture(scope="module", params=["sf0.01", "awkward", "one day", "empty"])
def data_dir(request, spark, data_root, tmp_path_factory):
    if request.param.startswith("sf"):
        return f"{data_root}/{request.param}"
    num_runs = {"awkward": 6, "one day": 1}.get(request.param)
    return write_tables(
        tmp_path_factory.mktemp("tables"),
        generate_edge_case_rows(6, num_runs) if num_runs else {},
    )


def run_query(data_dir, sql):
    with connect(data_dir) as connection:
        return connection.sql(sql).fetchall()


def area_under_curve(scores, labels):
    ranks = pd.Series(scores).rank()
    positives = sum(labels)
    return (ranks[list(labels)].sum() - positives * (positives + 1) / 2) / (
        positives * (len(ranks) - positives)
    )


def test_json_events_round_trip_before_and_after_images(spark, data_dir):
    expected = {}
    for isbn, op, *values in run_query(
        data_dir, f"WITH {build_unique_books_cte()} FROM books"
    ):
        before, after = (
            dict(zip(BOOK_COLUMNS, image)) for image in (values[:6], values[6:])
        )
        images = {
            "before": None if op == "I" else before,
            "after": None if op == "D" else after,
        }
        if op != "N":
            expected[isbn, op] = {"op": op, "key": isbn, **images}
    events = consumers.change_events_json(spark, data_dir).collect()
    assert all(len(event.event_json.splitlines()) == 1 for event in events)
    assert len(events) == len(expected)
    assert {(isbn, op): json.loads(payload) for isbn, op, payload in events} == expected


def test_key_turnover_is_exact_at_low_cardinality(spark, data_dir):
    sql = f"""WITH {OFFER_DIFF_CTES}
        SELECT extract_date, count(*) FILTER (change_type <> 'D'),
               count(*) FILTER (change_type = 'I'), count(*) FILTER (change_type = 'D')
        FROM runs LEFT JOIN steps USING (extract_date) GROUP BY ALL"""
    assert bag(estimates.approx_key_turnover(spark, data_dir)) == bag(
        run_query(data_dir, sql)
    )


def test_key_sketches_stay_accurate_and_compact_at_high_cardinality(spark, tmp_path):
    day_1_df = spark.range(0, 2_000_000).withColumn(RUN, lit(day(1)))
    day_2_df = spark.range(500_000, 3_000_000).withColumn(RUN, lit(day(2)))
    sketches = KeySketches(spark, f"{tmp_path}/sketches")
    sketches.catch_up(
        ExtractSeries.of(day_1_df.union(day_2_df), Layout(["id"], ["id"]), "id")
    )
    turnover = sketches.turnover().where(col(RUN) == day(2)).first()
    assert turnover[1:] == pytest.approx(
        (2_500_000, 1_000_000, 500_000), abs=0.01 * 3_000_000
    )
    assert (
        sum(path.stat().st_size for path in tmp_path.rglob("*.parquet")) < 2 * 4_300_000
    )


def test_price_move_quantiles_are_within_rank_tolerance(spark, data_dir):
    sql = f"""WITH {OFFER_DIFF_CTES}
        SELECT extract_date, list(move ORDER BY move)
        FROM (SELECT *, {parse_price_cents("new_price")} - {parse_price_cents("old_price")} AS move FROM steps)
        WHERE move <> 0 GROUP BY ALL"""
    moves_by_run = dict(run_query(data_dir, sql))
    actual = sorted(estimates.approx_price_move_quantiles(spark, data_dir).collect())
    percentiles = estimates.PRICE_MOVE_PERCENTILES
    assert [row[:2] for row in actual] == [
        (r, p) for r in sorted(moves_by_run) for p in percentiles
    ]
    for run, percentile, move_count, move in actual:
        moves = moves_by_run[run]
        min_rank = bisect_left(moves, move) + 1
        max_rank = bisect_right(moves, move)
        tolerance = 0.005 * len(moves) + 1
        assert move_count == len(moves) and min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= len(moves) * percentile / 100
            <= max_rank + tolerance
        )


def test_fuzzy_search_approximates_brute_force(spark, data_dir):
    ascii_lower = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

    def get_unmatched_labels(catalog, other_catalog):
        sql = f"""SELECT title || ' ' || author AS text, isbn_10
            FROM {catalog} ANTI JOIN {other_catalog} USING (isbn_10)
            WHERE text IS NOT NULL AND isbn_10 IS NOT NULL ORDER BY isbn_10 DESC"""
        return {
            text.translate(ascii_lower): isbn for text, isbn in run_query(data_dir, sql)
        }

    deleted = get_unmatched_labels("catalog_old", "catalog_new")
    inserted = get_unmatched_labels("catalog_new", "catalog_old")
    pairs = brute_force_similar_pairs(deleted, inserted, 0.7)
    expected = bag(
        [(a, b, deleted[a], inserted[b], similarity) for a, b, similarity in pairs]
    )
    actual = bag(identity.fuzzy_rekey_search(spark, data_dir))
    assert not actual - expected
    assert all(pair[0] != pair[1] for pair in expected - actual)
    assert len(expected - actual) <= math.ceil(0.05 * sum(a != b for a, b, _ in pairs))


def test_forecast_covers_penultimate_run_and_matches_update_count_baseline(
    spark, data_dir
):
    sql = f"""WITH {OFFER_DIFF_CTES}, last AS (SELECT max(extract_date) AS day FROM runs)
        SELECT seller_id, sku, bool_or(extract_date = day AND change_type <> 'N'),
               count(*) FILTER (extract_date < day AND change_type = 'U')
        FROM steps, last GROUP BY ALL HAVING bool_or(extract_date = day AND change_type <> 'I')"""
    expected = sorted(run_query(data_dir, sql))
    actual = sorted(estimates.offer_change_forecast(spark, data_dir).collect())
    assert [(r.seller_id, r.sku, r.changed) for r in actual] == [
        row[:3] for row in expected
    ]
    assert all(0 <= row.probability <= 1 for row in actual)
    labels = [row.changed for row in actual]
    if min(labels.count(True), labels.count(False)) >= 200:
        baseline_auc = area_under_curve([row[3] for row in expected], labels)
        assert (
            area_under_curve([row.probability for row in actual], labels)
            >= baseline_auc - 0.02
        )


def test_forecast_has_no_data_leakage_from_last_run(spark, tmp_path_factory):
    rows = generate_edge_case_rows(seed=7, runs=6)
    last_run = max(offer[2] for offer in rows["offer_extracts"])
    repriced = [
        (*o[:6], "$5.55", *o[7:]) if o[2] == last_run else o
        for o in rows["offer_extracts"]
    ]
    forecasts = [
        estimates.offer_change_forecast(
            spark, write_tables(tmp_path_factory.mktemp("t"), tables)
        )
        for tables in (rows, rows | {"offer_extracts": repriced})
    ]
    assert bag(forecasts[0]) != bag(forecasts[1])
    assert bag(forecasts[0].drop("changed")) == bag(forecasts[1].drop("changed"))


def test_match_model_scores_every_pair_and_beats_exact_match_baseline(spark, data_dir):
    sql = """SELECT review_id, same_book,
               CASE WHEN same_book IS NULL THEN 'open'
                    WHEN queued_on < DATE '2025-03-12' THEN 'train' ELSE 'test' END,
               EXISTS (FROM catalog_old o JOIN catalog_new n USING (title, author)
                       WHERE o.isbn_10 = old_isbn AND n.isbn_10 = new_isbn)
        FROM match_reviews ORDER BY 1"""
    reviews = run_query(data_dir, sql)
    predictions = sorted(identity.rekey_match_model(spark, data_dir).collect())
    assert [row[:2] for row in predictions] == [
        (review_id, split) for review_id, _, split, _ in reviews
    ]
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in predictions
    )
    holdout = [
        (row, review)
        for row, review in zip(predictions, reviews)
        if row.split == "test"
    ]
    if len(holdout) >= 50:
        num_correct = sum(row.predicted == review[1] for row, review in holdout)
        assert num_correct > sum(review[3] == review[1] for _, review in holdout)
        assert num_correct >= 0.9 * len(holdout)


def test_holdout_labels_do_not_affect_scores(spark, tmp_path_factory):
    rows = generate_edge_case_rows(seed=8, runs=12)
    flipped_reviews = [
        (
            (*review[:4], not review[4])
            if review[3] >= identity.HOLDOUT_START_DATE
            else review
        )
        for review in rows["match_reviews"]
    ]
    assert flipped_reviews != rows["match_reviews"]
    scores = [
        identity.rekey_match_model(
            spark, write_tables(tmp_path_factory.mktemp("t"), tables)
        )
        for tables in (rows, rows | {"match_reviews": flipped_reviews})
    ]
    assert bag(scores[0].drop("split")) == bag(scores[1].drop("split"))


def test_scores_every_delivery_after_first_per_seller(spark, data_dir):
    sql = """WITH sent AS (
            SELECT seller_id, extract_date FROM offer_deliveries
            UNION SELECT seller_id, extract_date FROM offer_extracts)
        SELECT seller_id, extract_date
        FROM (SELECT seller_id, min(extract_date) AS first_day FROM sent GROUP BY ALL)
        JOIN (SELECT DISTINCT extract_date FROM sent) ON extract_date > first_day"""
    actual = estimates.abnormal_delivery_scores(spark, data_dir).collect()
    assert bag([row[:2] for row in actual]) == bag(run_query(data_dir, sql))
    assert all(0 <= row.score < math.inf for row in actual)


def test_flags_exactly_the_injected_faults(spark, tmp_path):
    rng, offers, deliveries = random.Random(0), [], []
    for seller in range(30):
        # Seller 0 reprices most offers every day, and seller 1 always delivers a day later.
        prices, volatility = [0] * 60, 0.8 if seller == 0 else 0.1
        for run in range(1, 11):
            prices = [price + (rng.random() < volatility) for price in prices]
            listings = [(f"s{n}", f"${price}.00") for n, price in enumerate(prices)]
            delay_hours = rng.uniform(1, 5) + 24 * (seller == 1)
            if run == 9:
                without_currency = [(sku, price[1:]) for sku, price in listings]
                listings = {
                    2: listings[:20],
                    3: [],
                    4: listings * 2,
                    5: without_currency,
                }.get(seller, listings)
                delay_hours += 48 * (seller == 6)
            received_at = datetime.combine(day(run), time(), UTC) + timedelta(
                hours=delay_hours
            )
            deliveries.append((len(deliveries), seller, day(run), received_at, None))
            for sku, price in listings:
                offers.append(
                    (len(offers), 0, day(run), seller, sku, None, price, "1", None)
                )

    data_dir = write_tables(
        tmp_path, {"offer_extracts": offers, "offer_deliveries": deliveries}
    )
    abnormal_df = estimates.abnormal_delivery_scores(spark, data_dir).where(
        "is_abnormal"
    )
    reasons = {
        2: "deletes",
        3: "deletes",
        4: "repeats",
        5: "updates",
        6: "late_arrival",
    }
    expected = [(seller, day(9), reason) for seller, reason in reasons.items()]
    assert bag(abnormal_df.select("seller_id", RUN, "reason")) == bag(expected)


def detect_abnormal_days(spark, tmp_path, skus_by_day, declared_count):
    """Score one seller's daily offers and return a mapping of abnormal dates to reasons."""
    listings = [
        (day_number, str(sku))
        for day_number, skus in enumerate(skus_by_day, 1)
        for sku in skus
    ]
    offers = [
        (n, 0, day(d), 1, sku, None, "$1", "1", None)
        for n, (d, sku) in enumerate(listings)
    ]
    days = map(day, range(1, len(skus_by_day) + 1))
    deliveries = [
        (n, 1, d, datetime.combine(d, time(), UTC), declared_count)
        for n, d in enumerate(days)
    ]
    data_dir = write_tables(
        tmp_path, {"offer_extracts": offers, "offer_deliveries": deliveries}
    )
    abnormal_df = estimates.abnormal_delivery_scores(spark, data_dir).where(
        "is_abnormal"
    )
    return dict(abnormal_df.select(RUN, "reason").collect())


@pytest.mark.parametrize("declared", [40, None])
def test_four_consecutive_empty_extracts_are_all_abnormal(spark, tmp_path, declared):
    abnormal_days = detect_abnormal_days(
        spark, tmp_path, [range(40)] * 6 + [[]] * 4, declared
    )
    assert sorted(abnormal_days) == [day(7), day(8), day(9), day(10)]


@pytest.mark.parametrize(
    "daily_losses, abnormal",
    [([0] * 7, {day(9): "deletes"}), ([0, 150, 300, 50, 350, 100, 200], {})],
    ids=["steady", "volatile"],
)
def test_large_seller_is_scored_against_its_own_variability(
    spark, tmp_path, daily_losses, abnormal
):
    offer_counts = [
        20_000 - total_deleted for total_deleted in accumulate([0, *daily_losses, 400])
    ]
    assert (
        detect_abnormal_days(spark, tmp_path, list(map(range, offer_counts)), None)
        == abnormal
    )


def test_delivery_scores_agree_with_unseen_inspection_labels(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    inspections_df = spark.read.parquet(f"{data_dir}/delivery_inspections.parquet")
    findings_df = inspections_df.dropna(subset="finding")
    scored_df = estimates.abnormal_delivery_scores(spark, data_dir).join(
        findings_df, ["seller_id", RUN]
    )
    scores, fault_labels = zip(
        *scored_df.select("score", col("finding") != "sound").collect()
    )
    assert area_under_curve(scores, fault_labels) > 0.9
