"""Tests for model quality on held-out data, data leakage and edge-case inputs."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from clipshelf import Workspace, models
from clipshelf.models import keywords, recommendations, segments
from clipshelf.operators.joins import lookup
from tests.helpers import (
    timestamp_at,
    make_df,
    records,
    run_sql,
    collect_tuples,
    write_inputs,
)
from tests.rows import make_attempt, clip, product


def get_quality_report(spark, inputs: str, store: str, model_name: str) -> dict:
    (report,) = records(Workspace(spark, inputs, store).read(f"{model_name}_quality"))
    return report


def test_upload_failure_model_meets_auc_threshold_on_held_out_data(
    spark, large_inputs, store
):
    held_out = [
        row
        for row in records(models.upload_failure_model(spark, large_inputs, store))
        if row["held_out"]
    ]
    cancelled_risks, uploaded_risks = (
        np.array([row["risk"] for row in held_out if row["cancelled"] == label])
        for label in (1, 0)
    )
    auc = (np.sign(cancelled_risks[:, None] - uploaded_risks).mean() + 1) / 2
    assert auc >= 0.65
    metrics = get_quality_report(spark, large_inputs, store, "upload_failure_model")
    assert metrics == pytest.approx(
        {"held_out_attempts": len(held_out), "area_under_roc": auc}, abs=1e-3
    )


def test_held_out_labels_do_not_leak_into_upload_failure_model(spark, tmp_path):
    def score_attempts(subdir: str, held_out_status: str) -> list[tuple]:
        statuses = (
            ["uploaded", "cancelled", "uploaded"] * 10
            + ["uploaded"]
            + [held_out_status] * 10
        )
        attempts = [
            make_attempt(
                hour,
                clip(1),
                status,
                started_at=timestamp_at(hours=hour),
                file_bytes=hour or None,
                account=str(hour // 8),
            )
            for hour, status in enumerate(statuses)
        ]
        scored_df = models.upload_failure_model(
            spark, write_inputs(tmp_path / subdir, publish_attempts=attempts)
        )
        return collect_tuples(scored_df, "attempt_id", "held_out", "risk")

    first = score_attempts("a", "uploaded")
    second = score_attempts("b", "cancelled")
    assert [held_out for _, held_out, _ in first] == [False] * 31 + [True] * 10
    assert [risk for *_, risk in first] == pytest.approx(
        [risk for *_, risk in second], abs=1e-9
    )


@pytest.mark.parametrize("status", ["uploaded", "cancelled"])
def test_upload_failure_model_handles_single_attempt(spark, tmp_path, status):
    inputs = write_inputs(tmp_path, publish_attempts=[make_attempt(1, clip(1), status)])
    ((risk,),) = collect_tuples(models.upload_failure_model(spark, inputs), "risk")
    assert risk == pytest.approx(float(status == "cancelled"), abs=0.01)


def test_sales_model_outperforms_mean_baseline(spark, large_inputs, store):
    scored = models.sales_model(spark, large_inputs, store).toArrow()
    held_out, actual, predicted = (
        scored[name].to_numpy() for name in ("held_out", "log_sold", "predicted")
    )
    rmse, baseline_rmse = (
        math.sqrt(((estimate - actual)[held_out] ** 2).mean())
        for estimate in (predicted, actual[~held_out].mean())
    )
    assert rmse <= 0.9 * baseline_rmse
    expected = {
        "held_out_items": held_out.sum(),
        "error": rmse,
        "error_of_mean": baseline_rmse,
    }
    assert get_quality_report(
        spark, large_inputs, store, "sales_model"
    ) == pytest.approx(expected)


def test_predictions_are_finite_for_edge_case_inputs(spark, odd_inputs):
    risks = records(models.upload_failure_model(spark, odd_inputs))
    labeled_attempts_sql = "SELECT DISTINCT attempt_id FROM publish_attempts WHERE status IN ('uploaded', 'cancelled')"
    assert len(risks) == run_sql(odd_inputs, labeled_attempts_sql).num_rows
    assert all(0 <= row["risk"] <= 1 for row in risks)
    sales = records(models.sales_model(spark, odd_inputs))
    assert sales and all(math.isfinite(row["predicted"]) for row in sales)


def test_keyword_classifier_meets_accuracy_threshold(spark, sample_inputs, store):
    predictions = records(models.keyword_classifier(spark, sample_inputs, store))
    is_correct = [
        row["predicted"] == row["keyword"] for row in predictions if row["held_out"]
    ]
    assert np.mean(is_correct) >= 0.35
    metrics = get_quality_report(spark, sample_inputs, store, "keyword_classifier")
    assert metrics == pytest.approx(
        {"held_out_products": len(is_correct), "accuracy": np.mean(is_correct)}
    )


def test_keyword_classifier_ignores_case_whitespace_and_held_out_labels(
    spark, tmp_path
):
    labeled_titles = [
        ("mug", "tea mug"),
        ("mug", "big mug"),
        ("hat", "sun hat"),
        ("", " SUN  Hat "),
        ("secret", "unseen"),
    ]
    labeled_titles += [(None, "other"), ("hat", "  "), ("hat", None)]
    products = [
        product(row, keyword=keyword, title=title)
        for row, (keyword, title) in enumerate(labeled_titles, 1)
    ]
    predictions_df = models.keyword_classifier(
        spark, write_inputs(tmp_path, products=products)
    )
    assert collect_tuples(predictions_df, "product_row", "held_out", "predicted") == [
        (row, row == 5, keyword)
        for row, keyword in enumerate(["mug", "mug", "hat", "hat", "mug", "mug"], 1)
    ]


@pytest.mark.parametrize("size", ["sample", "large"])
def test_segments_are_compact_and_assign_shops_to_nearest_centroid(
    spark, request, store, size
):
    inputs = request.getfixturevalue(f"{size}_inputs")
    shops = models.shop_segments(spark, inputs, store).toArrow()
    features = np.column_stack(
        [shops[name].to_numpy() for name in ("log_price", "seller_rate", "rating")]
    )
    features, labels = (features - features.mean(0)) / features.std(0), shops[
        "segment"
    ].to_numpy()
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array([features[labels == label].mean(0) for label in range(4)])
    assert (
        ((features[:, None] - centroids) ** 2).sum(2).argmin(1) == labels
    ).mean() >= 0.98
    assert ((features - centroids[labels]) ** 2).sum() <= 0.55 * (features**2).sum()
    segment_sizes = collect_tuples(
        Workspace(spark, inputs, store).read("segment_centers"), "segment", "shops"
    )
    assert dict(segment_sizes) == Counter(labels)


def test_segmentation_handles_few_or_identical_shops(spark, odd_inputs):
    assert {
        row["segment"] for row in records(models.shop_segments(spark, odd_inputs))
    } <= {0, 1, 2, 3}
    identical_profiles_df = segments.build_shop_profiles(
        make_df(spark, "products", [product(row, shop=row) for row in range(5)])
    )
    assert (
        collect_tuples(segments.assign_segments(identical_profiles_df), "segment")
        == [(0,)] * 5
    )


def test_recommendations_outperform_popularity_baseline(spark, large_inputs, store):
    ordered_shops_sql = "SELECT account, shop_id FROM products WHERE shop_id IS NOT NULL GROUP BY ALL ORDER BY min(product_row)"
    shops_by_account = defaultdict(list)
    recommended = defaultdict(list)
    for row in run_sql(large_inputs, ordered_shops_sql).to_pylist():
        shops_by_account[row["account"]].append(row["shop_id"])
    train_shops = {
        account: set(shops) - set(shops[4::5])
        for account, shops in shops_by_account.items()
    }
    popularity = Counter(shop for shops in train_shops.values() for shop in shops)
    for account, *recommendation in collect_tuples(
        models.shop_recommendations(spark, large_inputs, store)
    ):
        recommended[account].append(recommendation)

    hits = baseline_hits = 0
    for account, shops in shops_by_account.items():
        ranks, recommended_shops, scores = zip(*recommended[account])
        candidates = sorted(
            popularity.keys() - train_shops[account],
            key=lambda shop: (-popularity[shop], shop),
        )
        assert ranks == tuple(range(1, 11)) and list(scores) == sorted(
            scores, reverse=True
        )
        assert len(set(recommended_shops) & set(candidates)) == 10
        hits += len(set(recommended_shops) & set(shops))
        baseline_hits += len(set(candidates[:10]) & set(shops))
    assert hits > baseline_hits
    assert (
        get_quality_report(spark, large_inputs, store, "shop_recommendations")["hits"]
        == hits
    )


def test_recommendations_match_brute_force_ranking_of_unseen_shops(spark):
    rng = np.random.default_rng(0)
    interactions = {
        (str(account), int(shop))
        for account in range(40)
        for shop in rng.zipf(1.3, 1 + account) % 60
    }
    interactions |= {("", shop) for _, shop in interactions if shop > 2}
    interactions_df = make_df(spark, "account string, shop_id bigint", interactions)
    shops = {
        shop: (popularity, topic)
        for shop, popularity, topic in collect_tuples(
            recommendations.fit_shop_topics(interactions_df, 4)
        )
    }
    recommended = collect_tuples(
        recommendations.recommend_shops(interactions_df, topics=4),
        "account",
        "suggestion_no",
        "shop_id",
    )

    global_topic_counts = Counter(shops[shop][1] for _, shop in interactions)
    for account in {account for account, _ in interactions}:
        topic_counts = Counter(
            shops[shop][1]
            for row_account, shop in interactions
            if row_account == account
        )
        affinity = {
            topic: (topic_counts[topic] + 3)
            / (topic_counts.total() * (count / len(interactions)) + 3)
            for topic, count in global_topic_counts.items()
        }
        candidates = [shop for shop in shops if (account, shop) not in interactions]
        expected = sorted(
            candidates,
            key=lambda shop: (-affinity[shops[shop][1]] * shops[shop][0], shop),
        )[:10]
        assert [
            shop for row_account, _, shop in recommended if row_account == account
        ] == expected


def test_keyword_classifier_uses_words_shared_by_many_keywords(report):
    products = [
        product(row, title="Mug", keyword=f"k{row:02}", product_id=1)
        for row in range(40)
    ]
    products += [
        product(row, title="Cup", keyword="commonest", product_id=1)
        for row in range(40, 45)
    ]
    predictions = report(models.keyword_classifier, "predicted", products=products)
    assert predictions == [("commonest",)] * 5 + [("k00",)] * 40


def test_word_shared_by_all_keywords_does_not_cause_join_explosion(spark, monkeypatch):
    labeled_titles = [(f"k{number}", f"new item{number}") for number in range(300)]
    products_df = make_df(spark, "keyword string, title string", labeled_titles)
    join_row_counts = []

    def lookup_spy(*args):
        joined_df = lookup(*args)
        join_row_counts.append(joined_df.count())
        return joined_df

    monkeypatch.setattr(keywords, "lookup", lookup_spy)
    predictions_df = keywords.predict_keywords(
        products_df, keywords.fit_vote_weights(products_df)
    )
    assert collect_tuples(predictions_df, "predicted", "title") == sorted(
        labeled_titles
    )
    assert sum(join_row_counts) < 20 * len(labeled_titles)


def test_predict_keywords_matches_brute_force_with_small_weights_and_ties(spark):
    rng, weights = random.Random(3), defaultdict(dict)
    for number in range(40):
        scale = rng.choice([1, 30, 2_000, 100_000, 6_000_000, 50_000_000])
        weights[f"w{number}"] = {
            f"k{key}": scale * rng.randint(1, 4) for key in rng.sample(range(20), 8)
        }
    titles = [
        " ".join(rng.sample([*weights, "unseen"], rng.randint(1, 5)))
        for _ in range(600)
    ] + ["unseen"]
    model_rows = [
        (word, *keyword_weight)
        for word in weights
        for keyword_weight in weights[word].items()
    ] + [(None, "commonest", None)]

    def reference_predict(title: str) -> str:
        scores = sum((Counter(weights[word]) for word in title.split()), Counter())
        return min(
            scores, key=lambda keyword: (-scores[keyword], keyword), default="commonest"
        )

    predictions_df = keywords.predict_keywords(
        make_df(spark, "title string", [(title,) for title in titles]),
        make_df(spark, "word string, keyword string, weight bigint", model_rows),
    )
    assert collect_tuples(predictions_df) == sorted(
        (title, reference_predict(title)) for title in titles
    )


@pytest.mark.parametrize("name", models.__all__)
def test_model_returns_no_rows_for_empty_input(spark, empty_inputs, name):
    assert getattr(models, name)(spark, empty_inputs).isEmpty()
