"""Test that models beat their baselines on held-out movies and score every edge-case row."""

import math
import random
from collections import Counter, defaultdict
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import functions as F

from cinelake.models import scores, tastes
from cinelake.models.genres import infer_genres
from cinelake.models.traits import TraitEncoder, TraitModel, MovieFeatures
from cinelake.operators.joins import counted_lookup
from cinelake.plans.search import Catalog
from cinelake.queries import predictions, suggestions
from cinelake.queries.definitions import expand_sql_template
from cinelake.queries.tables import read_catalog
from tests.support import (
    assert_same_rows,
    make_dataframe,
    read_rows,
    run_sql,
    measure_shuffled_rows,
    collect_tuples,
)

BUDGETED_MOVIES_SQL = """
SELECT id, CASE WHEN takings IS NULL THEN 'unknown' WHEN id % 5 = 0 THEN 'test' ELSE 'train' END,
       cost, takings
FROM (SELECT id, {{dollars budget}} AS cost, nullif({{dollars revenue}}, 0) AS takings
      FROM {{latest_crawl_rows}})
WHERE cost > 0
"""


@pytest.fixture(scope="module")
def large_dir(data_root):
    return str(data_root / "sf0.1")


def rmse(errors):
    return math.sqrt(np.mean(np.square(errors)))


def split(rows):
    return [[row for row in rows if row["split"] == name] for name in ("train", "test")]


def test_score_model_beats_mean_baseline(spark, large_dir):
    train, test = split(predictions.predict_movie_score(spark, large_dir).collect())
    mean_score = fmean(row["score"] for row in train)
    model_rmse = rmse([row["predicted_score"] - row["score"] for row in test])
    assert model_rmse <= 0.85 * rmse([mean_score - row["score"] for row in test])


def test_held_out_scores_do_not_leak_into_saved_model(
    spark, odd_dir, odd_rows, tmp_path
):
    catalog = read_catalog(spark, odd_dir)
    is_held_out = (F.col("movie_id") % 5 == 0) & (F.col("score") > 0)
    perturbed_df = catalog.movies.withColumn(
        "score", F.when(is_held_out, 1.0).otherwise(F.col("score"))
    )
    scores.train_score_model(
        scores.build_catalog_features(catalog._replace(movies=perturbed_df))
    ).save(tmp_path)

    features = scores.build_catalog_features(catalog)
    expected = collect_tuples(
        scores.predict_scores(features, scores.train_score_model(features))
    )
    assert_same_rows(
        scores.predict_scores(features, TraitModel.load(spark, tmp_path)), expected
    )
    assert len(expected) == len(odd_rows["movie_info"])
    assert all(0 <= predicted <= 100 for *_, predicted in expected)


def test_model_selection_saves_candidate_with_lowest_rmse(spark, sample_dir, tmp_path):
    features = scores.build_catalog_features(read_catalog(spark, sample_dir))
    report = scores.select_score_model(features, str(tmp_path)).toPandas()
    rated_movies = [
        movie for movie in read_rows(sample_dir, "movie_info") if movie["score"] > 0
    ]
    targets, folds = np.array(
        [(movie["score"], movie["movie_id"] % 5) for movie in rated_movies]
    ).T
    assert len(report) == 15
    for row in report.itertuples():
        errors = targets[folds == row.fold] - targets[folds != row.fold].mean()
        assert (row.test_movies, row.baseline_rmse) == (
            len(errors),
            pytest.approx(rmse(errors)),
        )
    mean_rmse = report.groupby("candidate")["rmse"].mean()
    assert set(report[report["chosen"]]["candidate"]) == {mean_rmse.idxmin()}
    assert mean_rmse.min() <= 0.95 * mean_rmse[0]
    assert TraitModel.load(spark, str(tmp_path)).fitted.stages


def test_top_feature_effects_recover_injected_effects(spark, odd_dir):
    catalog = read_catalog(spark, odd_dir)
    score = (
        50
        + 20 * (F.col("language") == "Haskari").cast("int")
        - 8 * F.col("runtime_minutes")
    )
    movies_df = catalog.movies.withColumn("score", score)
    features = scores.build_catalog_features(catalog._replace(movies=movies_df))
    effects = {
        row["trait"]: row for row in scores.get_top_feature_effects(features).collect()
    }
    assert max(effects, key=lambda feature: effects[feature]["effect"]) == "Haskari"
    assert effects["Haskari"]["finding"].startswith(
        "language Haskari raises the predicted score"
    )
    assert effects["half an hour longer"]["effect"] == pytest.approx(-4, abs=0.3)


def test_revenue_model_beats_mean_baseline(spark, large_dir):
    train, test = split(predictions.predict_revenue(spark, large_dir).collect())
    mean_log_revenue = fmean(math.log(row["revenue_usd"]) for row in train)
    model_rmse = rmse(
        [math.log(row["predicted_revenue"] / row["revenue_usd"]) for row in test]
    )
    assert model_rmse <= 0.8 * rmse(
        [mean_log_revenue - math.log(row["revenue_usd"]) for row in test]
    )


def test_hit_classifier_meets_minimum_auc(spark, large_dir):
    _, test = split(predictions.predict_hit_potential(spark, large_dir).collect())
    probabilities = np.array([row["hit_probability"] for row in test])
    is_hit = np.array([row["is_hit"] for row in test])
    assert np.mean(probabilities[is_hit, None] > probabilities[~is_hit]) >= 0.6


def test_box_office_predictions_cover_all_edge_case_movies_with_budget(spark, odd_dir):
    _, expected = run_sql(odd_dir, expand_sql_template(BUDGETED_MOVIES_SQL))
    revenue_predictions = collect_tuples(predictions.predict_revenue(spark, odd_dir))
    assert_same_rows([row[:4] for row in revenue_predictions], expected)
    assert all(0 < row[4] < math.inf for row in revenue_predictions)
    hit_predictions = collect_tuples(predictions.predict_hit_potential(spark, odd_dir))
    expected_labels = [
        (movie_id, split_name, revenue and revenue >= 2 * budget)
        for movie_id, split_name, budget, revenue in expected
    ]
    assert_same_rows([row[:3] for row in hit_predictions], expected_labels)
    assert all(0 <= row[3] <= 1 for row in hit_predictions)


@pytest.mark.parametrize(("tables", "margin"), [("sample_dir", 0.2), ("odd_dir", None)])
def test_genres_are_inferred_from_overview_only(spark, request, tables, margin):
    data_dir = request.getfixturevalue(tables)
    genres = defaultdict(set)
    for row in read_rows(data_dir, "movie_genres"):
        genres[row["movie_id"]] |= {row["genre"]} - {"N/A"}
    overviews = {
        movie["movie_id"]: movie["overview"]
        for movie in read_rows(data_dir, "movie_info")
    }
    rows = predictions.infer_missing_genres(spark, data_dir).collect()
    train, test = split(rows)
    train_genre_counts = Counter(
        genre for row in train for genre in genres[row["movie_id"]]
    )

    assert sorted(row["movie_id"] for row in rows) == sorted(overviews)
    assert all(
        (split_name == "unlabelled") == (not genres[movie_id])
        for movie_id, split_name, _ in rows
    )
    assert {row["predicted_genre"] for row in rows} <= set(train_genre_counts)
    overview_predictions = {(overviews[movie_id], genre) for movie_id, _, genre in rows}
    assert len(overview_predictions) == len(set(overviews.values()))
    if margin:
        baseline_accuracy = fmean(
            max(train_genre_counts, key=train_genre_counts.get) in genres[movie_id]
            for movie_id, _, _ in test
        )
        assert (
            fmean(genre in genres[movie_id] for movie_id, _, genre in test)
            >= baseline_accuracy + margin
        )


def test_segments_are_compact_and_match_nearest_centroids(spark, sample_dir):
    segment_by_movie = dict(
        collect_tuples(predictions.segment_movies(spark, sample_dir))
    )
    feature_cols = ["release_year", "runtime_minutes", "score", "budget", "revenue"]
    movies = [
        m
        for m in read_rows(sample_dir, "movie_info")
        if all(m[name] for name in feature_cols)
    ]
    assert set(segment_by_movie) == {movie["movie_id"] for movie in movies}
    points = np.array([[movie[name] for name in feature_cols] for movie in movies])
    points[:, 3:] = np.log(points[:, 3:])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    segments = np.array([segment_by_movie[movie["movie_id"]] for movie in movies])
    assert set(segments) == set(range(8))
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(8)]
    )
    distances = np.square(points[:, None] - centroids).sum(axis=2)
    assert np.mean(distances.argmin(axis=1) == segments) >= 0.9
    assert np.square(points - centroids[segments]).sum() <= np.square(points).sum() / 2


@pytest.mark.parametrize(("tables", "gain"), [("large_dir", 1.2), ("odd_dir", None)])
def test_recommendations_exclude_seen_movies_and_beat_popularity_baseline(
    spark, request, tables, gain
):
    data_dir = request.getfixturevalue(tables)
    histories = defaultdict(dict)
    recommendations = defaultdict(list)
    requests = read_rows(data_dir, "search_requests")
    for row in sorted(
        requests, key=lambda row: (row["requested_at"], row["request_id"])
    ):
        if None not in (row["visitor_id"], row["opened_movie_id"]):
            histories[row["visitor_id"]].setdefault(row["opened_movie_id"])
    held_out = {
        visitor: history.popitem()[0]
        for visitor, history in histories.items()
        if len(history) >= 3
    }
    visitor_counts = Counter(movie for movies in histories.values() for movie in movies)
    for row in sorted(
        collect_tuples(suggestions.learn_visitor_recommendations(spark, data_dir))
    ):
        recommendations[row[0]].append(row[1:])

    for visitor, history in histories.items():
        ranks, movies, affinities = zip(*recommendations[visitor])
        assert list(ranks) == list(
            range(1, min(10, len(visitor_counts) - len(history)) + 1)
        )
        assert len(set(movies) & (visitor_counts.keys() - history.keys())) == len(
            movies
        )
        assert list(affinities) == sorted(
            filter(math.isfinite, affinities), reverse=True
        )
    if gain:
        popular_movies = sorted(
            visitor_counts, key=lambda movie: (-visitor_counts[movie], movie)
        )
        hits = sum(
            held_out[v] in [row[1] for row in recommendations[v]] for v in held_out
        )
        baseline = {
            v: [m for m in popular_movies if m not in histories[v]][:10]
            for v in held_out
        }
        assert hits > gain * sum(held_out[v] in baseline[v] for v in held_out)


def test_cluster_count_scales_with_visitor_count(spark):
    factors = F.array(*(F.randn(100 * i) for i in range(tastes.ALS_RANK))).alias(
        "taste"
    )
    visitors_df = spark.range(3200, numPartitions=2).select(
        F.col("id").alias("visitor_id"), factors
    )
    assert (
        tastes._cluster_visitors(visitors_df, seed=1)
        .select("taste_group")
        .distinct()
        .count()
        == 40
    )


def test_recommender_shards_hot_visitor_and_movie_keys(spark, monkeypatch):
    monkeypatch.setattr(tastes, "PAIRS_PER_VECTOR", 30)
    pairs = [(0, movie) for movie in range(1, 100)] + [
        (visitor, 0) for visitor in range(1, 100)
    ]
    interactions_df = make_dataframe(spark, "visitor_id bigint, movie_id bigint", pairs)
    recommendations = collect_tuples(
        tastes.recommend_by_cluster(interactions_df, count=2), "visitor_id", "movie_id"
    )
    assert [pair for pair in recommendations if 0 in pair] == [(0, 0)]
    assert len(set(recommendations)) == 1 + 2 * 99


def test_visitor_factors_stay_distinct_on_id_hash_collision(spark):
    ids_df = spark.range(400_000).select(F.xxhash64("id").alias("id"))
    hash32 = F.hash("id", F.lit(0).cast("bigint"))
    hash_buckets_df = ids_df.groupBy(hash32).agg(F.collect_list("id").alias("ids"))
    first_id, second_id = hash_buckets_df.where(F.size("ids") == 2).first()["ids"]
    pairs = [
        (visitor, 10 * (visitor % 2) + movie)
        for visitor in range(20)
        for movie in range(4)
    ]
    interactions_df = make_dataframe(
        spark,
        "visitor_id bigint, movie_id bigint",
        [*pairs, (first_id, 0), (second_id, 10)],
    )
    factor_rows = collect_tuples(
        tastes.fit_visitor_factors(interactions_df, len(pairs) + 2)
    )
    factors = {visitor: np.array(vector) for visitor, vector in factor_rows}
    for visitor_id, similar_id, dissimilar_id in ((first_id, 0, 1), (second_id, 1, 0)):
        assert factors[visitor_id] @ factors[similar_id] > 5 * abs(
            factors[visitor_id] @ factors[dissimilar_id]
        )


def test_infer_genres_supports_high_cardinality_labels(spark):
    def make_genre_token(movie_id):
        return "".join(chr(97 + int(digit)) for digit in f"{movie_id // 10:03}")

    movie_ids = range(1200)
    movie_rows = [
        {"movie_id": i, "overview": f"a {make_genre_token(i)}"} for i in movie_ids
    ]
    movies_df = make_dataframe(spark, "movie_info", movie_rows)
    genres = [(i, f"Genre {i // 10}") for i in movie_ids]
    inferred_df = infer_genres(
        Catalog(movies_df, None, make_dataframe(spark, "movie_genres", genres))
    )
    assert_same_rows(inferred_df.drop("split"), genres)


def test_movies_are_not_shuffled_once_per_genre(spark):
    movie_ids, num_genres = range(2000), 41
    movies_df = make_dataframe(
        spark,
        "movie_info",
        [{"movie_id": i, "overview": "a long day"} for i in movie_ids],
    )
    genres_df = make_dataframe(
        spark, "movie_genres", [(i, f"Genre {i % num_genres}") for i in movie_ids]
    )
    rows, shuffled_count = measure_shuffled_rows(
        spark, lambda: collect_tuples(infer_genres(Catalog(movies_df, None, genres_df)))
    )
    assert len(rows) == len(movie_ids) <= shuffled_count < 15 * len(movie_ids)


@pytest.mark.parametrize("broadcast", [0, 40])
def test_infer_genres_matches_naive_bayes_regardless_of_broadcast_limit(
    spark, monkeypatch, broadcast
):
    monkeypatch.setattr("cinelake.models.genres.COMMON_PAIRS", broadcast)
    monkeypatch.setattr("cinelake.models.genres.GENRES_PER_ROW", 2)
    monkeypatch.setattr(counted_lookup, "__defaults__", ("inner", broadcast))
    rng, movie_ids = random.Random(0), range(200)
    words = [
        {"x" * int(rng.paretovariate(0.7)) for _ in range(i % 7)} for i in movie_ids
    ]
    genres = [(i, genre) for i in movie_ids for genre in rng.sample("ABCDE", i % 3)]
    train = [(i, genre) for i, genre in genres if i % 5]
    genre_counts = Counter(genre for _, genre in train)
    pair_counts = Counter((word, genre) for i, genre in train for word in words[i])
    word_totals, genre_totals = (
        Counter(pair[axis] for pair in pair_counts.elements()) for axis in (0, 1)
    )

    def score_genre(movie_id, genre):
        shared_words = [word for word in words[movie_id] if pair_counts[word, genre]]
        lifts = [
            pair_counts[w, genre]
            / genre_totals[genre]
            / (word_totals[w] / pair_counts.total())
            for w in shared_words
        ]
        terms = [
            math.log(genre_counts[genre]),
            *(math.log1p(lift * 0.7 / (1 - 0.7)) for lift in lifts),
        ]
        return sum(math.floor(term * 1e6) for term in terms)

    movie_rows = [{"movie_id": i, "overview": " ".join(words[i])} for i in movie_ids]
    movies_df = make_dataframe(spark, "movie_info", movie_rows)
    inferred_df = infer_genres(
        Catalog(movies_df, None, make_dataframe(spark, "movie_genres", genres))
    )
    expected = [
        (i, min((-score_genre(i, genre), genre) for genre in genre_counts)[1])
        for i in movie_ids
    ]
    assert_same_rows(inferred_df.drop("split"), expected)


@pytest.mark.parametrize("movies", [3, 300])
def test_target_encoding_does_not_leak_own_target(spark, movies):
    movies_df = spark.range(movies).selectExpr(
        "id AS movie_id",
        "2000 AS release_year",
        "1.0D AS runtime_h",
        "1.0D AS budget_usd",
    )
    movies_df = movies_df.union(movies_df.limit(1).withColumn("movie_id", F.lit(-1)))
    labels_df = movies_df.where("movie_id >= 0").selectExpr(
        "movie_id", "'genre' AS kind", "'A' AS label"
    )

    def get_encoded_feature(target_value):
        # The unlabelled movie offsets the change, so that the mean target stays the same.
        target = F.expr(
            f"decode(movie_id, 0, {target_value}, -1, -{target_value}, movie_id % 7)"
        )
        features = MovieFeatures(movies_df, labels_df)
        encoded_df = TraitEncoder.fit(features, target).encode(features, target)
        return encoded_df.where("movie_id = 0").first()["features"][0]

    assert get_encoded_feature(0) == pytest.approx(get_encoded_feature(1000))
