"""Test that estimates stay within their error bounds and models outperform their baselines."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tablewright.plans import (
    discovery,
    discovery_sql,
    statistics,
    statistics_sql,
    suggestions,
    suggestions_sql,
)
from tablewright.plans.model import MOVIE_FILE, read_table
from tests.support import to_multiset, run_sql


@pytest.fixture(params=["medium_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_close(estimated, exact):
    """Assert that rows match, allowing the last column to differ by the larger of 5% and 2."""
    estimates, counts = (
        {row[:-1]: row[-1] for row in to_multiset(rows)} for rows in (estimated, exact)
    )
    assert estimates.keys() == counts.keys()
    assert all(
        abs(estimates[key] - count) <= max(2, 0.05 * count)
        for key, count in counts.items()
    )


def test_distinct_count_estimates_are_within_tolerance(spark, data_dir):
    exact = run_sql(data_dir, discovery_sql.EXACT_DISTINCTS_SQL)
    assert_close(discovery.distinct_estimates(spark, data_dir), exact)


def test_genre_renter_estimates_are_within_tolerance(spark, data_dir):
    exact = run_sql(data_dir, statistics_sql.EXACT_GENRE_RENTERS_SQL)
    assert_close(statistics.genre_renter_estimates(spark, data_dir), exact)


def test_days_out_percentiles_are_within_rank_error(spark, data_dir):
    durations_by_rating = dict(
        to_multiset(run_sql(data_dir, statistics_sql.SORTED_DAYS_OUT_SQL)).keys()
    )
    actual = statistics.days_out_percentiles(spark, data_dir).collect()
    assert to_multiset(row[:2] for row in actual) == to_multiset(
        (r, pct) for r in durations_by_rating for pct in (50, 90, 99)
    )
    for rating, pct, count, days in actual:
        durations = durations_by_rating[rating]
        assert count == len(durations) and days in durations
        assert bisect_left(durations, days) <= (pct / 100 + 0.002) * count
        assert bisect_right(durations, days) >= (pct / 100 - 0.002) * count


def test_genre_predictions_cover_all_movies_and_beat_majority_baseline(spark, data_dir):
    movies = suggestions.suggest_genres(spark, data_dir).collect()
    expected = run_sql(data_dir, suggestions_sql.LABELLED_MOVIES_SQL)
    assert to_multiset(movie[:3] for movie in movies) == to_multiset(expected)
    train_label_counts = Counter(
        movie.known_genre for movie in movies if movie.split_name == "train"
    )
    assert {movie.predicted_genre for movie in movies} <= set(train_label_counts)
    if train_label_counts.total() >= 500:
        test_movies = [movie for movie in movies if movie.split_name == "test"]
        model_correct = sum(
            movie.predicted_genre == movie.known_genre for movie in test_movies
        )
        baseline_correct = sum(
            movie.known_genre == train_label_counts.most_common(1)[0][0]
            for movie in test_movies
        )
        assert model_correct >= baseline_correct + 0.1 * len(test_movies)


def test_held_out_labels_do_not_leak_into_predictions(spark, warehouse, medium_dir):
    raw_df = read_table(spark, medium_dir, MOVIE_FILE)
    masked_genre = F.expr("if(try_cast(movie_id AS BIGINT) % 5 = 0, 'Hidden', genre)")
    predictions = []
    for df in (raw_df, raw_df.withColumn("genre", masked_genre)):
        with warehouse.publish() as publication:
            suggestions.store_genre_suggestions(publication, df)
        stored_df = warehouse.read(suggestions.GENRE_SUGGESTIONS)
        predictions.append(to_multiset(stored_df.select("movie_id", "predicted_genre")))
    assert predictions[0] == predictions[1]
    assert warehouse.read(suggestions.GENRE_QUALITY).first().accuracy == 0


def test_recommendations_are_unseen_ranked_and_beat_popularity_baseline(
    spark, data_dir
):
    seen_by_customer = defaultdict(set)
    held_out = set()
    popularity = Counter()
    rentals = to_multiset(run_sql(data_dir, suggestions_sql.KNOWN_RENTALS_SQL))
    for customer, movie, is_past in rentals.elements():
        if is_past:
            seen_by_customer[customer].add(movie)
            popularity[movie] += 1
        else:
            held_out.add((customer, movie))
    ranking = sorted(popularity, key=lambda movie: (-popularity[movie], movie))
    recommendations = defaultdict(list)
    for row in suggestions.recommend_movies(spark, data_dir).orderBy("place").collect():
        recommendations[row.customer_id].append(row)
    assert recommendations.keys() <= seen_by_customer.keys()

    hits = baseline_hits = 0
    for customer, rented in seen_by_customer.items():
        rows, candidates = recommendations[customer], [
            movie for movie in ranking if movie not in rented
        ]
        recommended_ids, scores = {row.movie_id for row in rows}, [
            row.score for row in rows
        ]
        assert [row.place for row in rows] == list(
            range(1, min(10, len(candidates)) + 1)
        )
        assert len(recommended_ids) == len(rows) and recommended_ids <= set(candidates)
        assert scores == sorted(scores, reverse=True) and all(
            map(math.isfinite, scores)
        )
        hits += sum((customer, movie) in held_out for movie in recommended_ids)
        baseline_hits += sum((customer, movie) in held_out for movie in candidates[:10])
    assert len(seen_by_customer) < 1_000 or hits > baseline_hits
