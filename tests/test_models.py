"""Tests that models beat their baselines on holdout data, avoid label leakage, and handle edge-case or missing input."""

import itertools
import math
import random
import statistics
from collections import Counter, defaultdict
from decimal import Decimal

import numpy as np
import pytest
from pyspark.ml.recommendation import ALS
from pyspark.sql.functions import lit

from dealmill.jobs import TOPICS
from dealmill.plans.models import factors, recommendations
from dealmill.plans.models.clusters import item_clusters
from dealmill.plans.models.deals import (
    estimate_list_prices,
    build_list_price_inputs,
    list_price_model,
    sell_out_model,
)
from dealmill.plans.models.departments import (
    department_classifier,
    build_department_inputs,
)
from dealmill.plans.models.training import load_model
from dealmill.sources.tables import open_tables
from tests.builders import sighting
from tests.compare import to_multiset, run_sql
from tests.odd_tables import build_edge_case_tables

LIKES_SQL = """
    SELECT id_users, id_deals, min(user_deals.id) % 5 = 0 FROM user_deals JOIN deals ON deals.id = id_deals
    WHERE type IN ('saved', 'shared') AND id_users IS NOT NULL GROUP BY 1, 2
"""


@pytest.fixture(scope="module")
def large(test_data):
    return str(test_data / "sf0.1")


def test_department_classifier_beats_majority_baseline_and_matches_saved_model(
    spark, sample, output
):
    predictions_df = department_classifier(spark, sample, output)
    labeled_rows = predictions_df.dropna().collect()
    metrics = open_tables(spark, output)["department_quality"].first()
    assert metrics.accuracy == pytest.approx(
        statistics.mean(row.department == row.predicted for row in labeled_rows)
    )
    assert metrics.accuracy > metrics.baseline_accuracy + 0.25

    rescored_df = load_model(spark, output, "department").transform(
        build_department_inputs(open_tables(spark, sample)["offer_log"])
    )
    assert to_multiset(predictions_df) <= to_multiset(
        rescored_df.select(*predictions_df.columns)
    )


def test_department_classifier_handles_edge_case_items(spark, odd):
    predictions = department_classifier(spark, odd).collect()
    assert predictions and all(row.predicted is not None for row in predictions)


def test_sell_out_model_meets_auc_threshold_and_is_calibrated(spark, large, output):
    rows = sell_out_model(spark, large, output).collect()
    positive_scores, negative_scores = (
        [row.probability for row in rows if row.sold_out == label]
        for label in (True, False)
    )
    auc = statistics.fmean(
        (pos > neg) + (pos == neg) / 2
        for pos in positive_scores
        for neg in negative_scores
    )
    assert auc > 0.68
    assert statistics.fmean(positive_scores + negative_scores) == pytest.approx(
        len(positive_scores) / len(rows), abs=0.05
    )
    assert open_tables(spark, output)[
        "sell_out_quality"
    ].first().area_under_roc == pytest.approx(auc, abs=0.005)


def test_list_price_model_beats_median_markup_baseline(spark, large, output):
    rows = list_price_model(spark, large, output).where("list_price > 0").collect()
    training_sql = "deals WHERE sale_price > 0 AND list_price > 0 AND id % 5 <> 0"
    _, [(median_markup,)] = run_sql(
        f"SELECT median(list_price / sale_price) FROM {training_sql}", large
    )
    model_error = statistics.fmean(
        abs(math.log(row.estimate / float(row.list_price))) for row in rows
    )
    baseline_error = statistics.fmean(
        abs(math.log(median_markup * float(row.sale_price / row.list_price)))
        for row in rows
    )
    assert model_error < 0.85 * baseline_error
    metrics = open_tables(spark, output)["list_price_quality"].first()
    assert (metrics.error, metrics.baseline_error) == pytest.approx(
        (model_error, baseline_error), rel=0.01
    )

    tables = open_tables(spark, output)
    model_artifacts = (
        load_model(spark, output, "list_price"),
        tables["list_price_tags"],
        tables["item_list_prices"],
    )
    rescored_df = estimate_list_prices(
        build_list_price_inputs(open_tables(spark, large)), *model_artifacts
    )
    assert to_multiset((row.id, row.estimate) for row in rows) <= to_multiset(
        rescored_df.select("id", "estimate")
    )


@pytest.mark.parametrize(
    ("job", "answer", "changed", "highest"),
    [
        (sell_out_model, "status", "sold out", 1),
        (list_price_model, "list_price", Decimal(777), math.inf),
    ],
    ids=["sell_out", "list_price"],
)
def test_holdout_labels_do_not_leak_into_edge_case_predictions(
    spark, odd, land, job, answer, changed, highest
):
    def get_predictions(source):
        return {row[0]: row[-1] for row in job(spark, source).collect()}

    tables = build_edge_case_tables()
    tables["deals"] = [
        deal if deal["id"] % 5 else {**deal, answer: changed}
        for deal in tables["deals"]
    ]
    original_predictions = get_predictions(odd)
    assert original_predictions and all(
        0 < value < highest for value in original_predictions.values()
    )
    assert original_predictions.items() <= get_predictions(land(**tables)).items()


def test_rare_brands_drive_predictions_despite_high_cardinality(spark, land):
    """Use 450 brands with 20 deals each, plus two rarer brands. Even brand IDs sell out and list at 2x the sale price."""
    brand_by_deal = {deal_id: deal_id // 20 for deal_id in range(9_000)} | {
        deal_id: deal_id // 10 for deal_id in range(9_000, 9_020)
    }
    labels_by_parity = [
        {"status": "sold out", "list_price": Decimal(20)},
        {"status": "live", "list_price": Decimal(11)},
    ]
    deals = [
        {"id": deal_id, "sale_price": Decimal(10), **labels_by_parity[brand_id % 2]}
        for deal_id, brand_id in brand_by_deal.items()
    ]
    deals[9_011]["list_price"] = Decimal(9_999_999)
    deal_brands = [
        {"id": deal_id, "id_deals": deal_id, "id_brands": brand_id}
        for deal_id, brand_id in brand_by_deal.items()
    ]
    source = land(deals=deals, deal_brands=deal_brands)

    probabilities = dict(
        sell_out_model(spark, source).select("id", "probability").collect()
    )
    assert probabilities[9_010] < 0.2 and probabilities[9_000] > 0.8
    estimates = dict(list_price_model(spark, source).select("id", "estimate").collect())
    assert (estimates[9_000], estimates[9_010]) == pytest.approx((20, 11), rel=0.15)


def validate_and_count_hits(recommendations_df, source):
    """Validate the recommendations' structure and return holdout hit counts for the model and popularity baseline."""
    _, likes = run_sql(LIKES_SQL, source)
    training_likes = defaultdict(set)
    recommendations_by_user = defaultdict(list)
    for user, deal in [like[:2] for like in likes if not like[2]]:
        training_likes[user].add(deal)
    for row in sorted(recommendations_df.collect()):
        recommendations_by_user[row.id_users].append(row)
    like_counts = Counter(deal for deals in training_likes.values() for deal in deals)
    deals_by_popularity = sorted(
        like_counts, key=lambda deal: (-like_counts[deal], deal)
    )

    assert recommendations_by_user.keys() == training_likes.keys()
    baseline_by_user = {}
    for user, rows in recommendations_by_user.items():
        baseline_by_user[user] = [
            deal for deal in deals_by_popularity if deal not in training_likes[user]
        ][:10]
        assert [row.rank for row in rows] == list(
            range(1, len(baseline_by_user[user]) + 1)
        )
        assert len(
            {row.id_deals for row in rows} & like_counts.keys() - training_likes[user]
        ) == len(rows)
        assert [row.score for row in rows] == sorted(
            (row.score for row in rows), reverse=True
        )
    holdout_likes = [
        like[:2] for like in likes if like[2] and like[0] in training_likes
    ]
    hits = sum(
        deal in {row.id_deals for row in recommendations_by_user[user]}
        for user, deal in holdout_likes
    )
    return hits, sum(deal in baseline_by_user[user] for user, deal in holdout_likes)


def test_recommendations_beat_popularity_baseline(spark, sample, output):
    hits, baseline_hits = validate_and_count_hits(
        recommendations.deal_recommendations(spark, sample, output), sample
    )
    metrics = open_tables(spark, output)["recommendations_quality"].first()
    assert hits > baseline_hits and (metrics.hits, metrics.baseline_hits) == (
        hits,
        baseline_hits,
    )


def test_recommendations_are_complete_and_deterministic_with_many_tiles(
    spark, odd, land, monkeypatch
):
    monkeypatch.setattr(recommendations, "TILE_SIDE", 8)
    recommendations_df = recommendations.deal_recommendations(spark, odd)
    validate_and_count_hits(recommendations_df, odd)
    reversed_source = land(
        **{name: rows[::-1] for name, rows in build_edge_case_tables().items()}
    )
    assert to_multiset(
        recommendations.deal_recommendations(spark, reversed_source)
    ) == to_multiset(recommendations_df)


def test_top_k_search_prunes_candidates_and_matches_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(1)
    als_rank = recommendations.ALS_SETTINGS["rank"]
    user_factors = rng.integers(-1, 4, (30, als_rank)) * 1.0
    deal_factors = rng.integers(0, 4, (100, als_rank)).repeat(3, axis=0) * 1.0
    weights = 0.8 ** rng.permutation(100).repeat(3)
    # Deals tie in groups of three. User 0 scores all deals equally, user 1 has no positive score,
    # user 2 already likes the highest-weighted deals, and user 3 likes all but four.
    user_factors[0], user_factors[1], deal_factors[30:33] = 0, -1, 0
    likes = {(user, int(deal)) for user in range(30) for deal in rng.choice(12, 3)}
    likes |= {(2, int(deal)) for deal in np.argsort(-weights)[:45]} | {
        (3, deal) for deal in range(296)
    }

    scored_pair_count = spark.sparkContext.accumulator(0)
    original_best_in_tile = recommendations._best_in_tile

    def spy_best_in_tile(vectors, *args):
        scored_pair_count.add(
            vectors["id_users"].null_count * vectors["id_deals"].null_count
        )
        return original_best_in_tile(vectors, *args)

    monkeypatch.setattr(recommendations, "_best_in_tile", spy_best_in_tile)
    monkeypatch.setattr(recommendations, "TILE_SIDE", 20)
    monkeypatch.setattr(recommendations, "_STEP", 7)
    actual_df = recommendations._recommend_top_unseen(
        spark.createDataFrame(
            enumerate(user_factors.tolist()), "id_users bigint, vector array<double>"
        ),
        spark.createDataFrame(
            zip(range(300), deal_factors.tolist(), weights.tolist()),
            ["id_deals", "vector", "weight"],
        ),
        spark.createDataFrame(sorted(likes), "id_users bigint, id_deals bigint"),
        10,
    )
    expected = []
    for user, scores in enumerate(user_factors @ deal_factors.T * weights):
        unseen_deals = [
            deal
            for deal in np.argsort(-scores, kind="stable")
            if (user, deal) not in likes
        ]
        expected += [
            (user, rank, deal, scores[deal])
            for rank, deal in enumerate(unseen_deals[:10], 1)
        ]
    assert sorted(actual_df.collect()) == expected
    assert 0 < scored_pair_count.value < len(user_factors) * len(deal_factors) / 4


def test_als_factors_match_mllib_when_solved_in_many_groups(spark, monkeypatch):
    monkeypatch.setattr(factors, "PAIRS_PER_GROUP", 20)
    settings = {**recommendations.ALS_SETTINGS, "rank": 4, "maxIter": 2}
    likes = [
        (user, item)
        for user in range(1, 41)
        for item in range(1, 21)
        if user % item == 0
    ]
    likes_df = spark.createDataFrame(likes, "user int, item int")
    als = ALS(implicitPrefs=True, numUserBlocks=2, numItemBlocks=2, **settings)
    model = als.fit(likes_df.withColumn("rating", lit(1)))
    for actual_df, expected_df in zip(
        factors.fit_implicit_als(likes_df, settings, 2),
        [model.userFactors, model.itemFactors],
    ):
        assert dict(actual_df.collect()) == {
            key: pytest.approx(vector, abs=1e-6)
            for key, vector in expected_df.collect()
        }


def test_clustering_recovers_and_labels_product_types(spark, land):
    product_types = ["steel kettle spout", "canvas tent pole", "oak desk drawer"]
    items = [
        {"id": n, "title": f"{product_types[n % 3]} {['red', 'blue'][n % 2]} m{n}"}
        for n in range(60)
    ]
    deals = [
        {"id": n, "id_items": n, "sale_price": Decimal(10 ** (n % 3 + 1))}
        for n in range(30)
    ]
    clustered_items = item_clusters(
        spark, land(catalog_items=items, deals=deals), clusters=3
    ).collect()
    assert len(clustered_items) == 60
    for row in clustered_items:
        assert set(row.proposed_label.split()) == set(product_types[row.id % 3].split())
        assert (row["items"], row.typical_price) == (20, 10 ** (row.id % 3 + 1))


def test_clustering_uses_less_frequent_terms_in_large_vocabulary(spark, land):
    common_text = " ".join(map("".join, itertools.product("bcdfghklmnprs", repeat=3)))
    items = [
        {"id": n, "description": common_text, "specs": ["kettle", "tent"][n % 2]}
        for n in range(10)
    ]
    clustered_items = item_clusters(
        spark, land(catalog_items=items), clusters=2
    ).collect()
    assert (
        len({row.cluster for row in clustered_items})
        == len({(row.id % 2, row.cluster) for row in clustered_items})
        == 2
    )


def test_clusters_align_with_unseen_seller_subcategories(spark, sample):
    _, item_subcategories = run_sql(
        """
        SELECT id_items, min(lower(split_part(label, '/', 2)))
        FROM deals JOIN deal_categories ON id_deals = deals.id JOIN categories ON categories.id = id_categories
        WHERE label LIKE '%/%' AND id_items IN (SELECT id FROM catalog_items) GROUP BY 1
        """,
        sample,
    )

    def count_majority_matches(cluster_by_item):
        counts = Counter(
            (cluster_by_item[item], subcategory)
            for item, subcategory in item_subcategories
        )
        return sum(
            {
                cluster: count for (cluster, _), count in reversed(counts.most_common())
            }.values()
        )

    assignments = dict(item_clusters(spark, sample).select("id", "cluster").collect())
    shuffled_assignments = dict(
        zip(
            assignments,
            random.Random(1).sample(list(assignments.values()), len(assignments)),
        )
    )
    assert count_majority_matches(assignments) > 1.5 * count_majority_matches(
        shuffled_assignments
    )


def test_every_edge_case_item_is_assigned_a_cluster(spark, odd):
    assert sorted(row.id for row in item_clusters(spark, odd).collect()) == list(
        range(1, 41)
    )


@pytest.mark.parametrize("job", TOPICS["Models"])
def test_models_handle_empty_and_single_row_training_sets(spark, land, job):
    assert job(spark, land()).collect() == []
    source = land(
        offer_log=[sighting(1, categories=["Home"]), sighting(5, item_id="item-5")],
        catalog_items=[{"id": 1}, {"id": 2}],
        deals=[
            {
                "id": n,
                "status": "live",
                "sale_price": Decimal(1),
                "list_price": Decimal(2),
            }
            for n in (1, 5)
        ],
        user_deals=[
            {"id": n, "id_users": n, "id_deals": deal_id, "type": "saved"}
            for n, deal_id in ((1, 1), (2, 5))
        ],
    )
    assert job(spark, source).collect()
