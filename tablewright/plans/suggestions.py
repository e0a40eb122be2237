"""Genre predictions for unlabelled movies, and movie recommendations for each customer.

Each job also stores and logs evaluation metrics on held-out data, alongside a naive baseline.
"""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.columns import prepend_literal_columns
from tablewright.functions.text import clean_text
from tablewright.operators.classify import tune_feature_threshold, predict_labels
from tablewright.operators.recommend import recommend, recommend_popular
from tablewright.operators.skew import lookup, repartition_small_input
from tablewright.plans.catalog import with_movie_id
from tablewright.plans.model import (
    ACCOUNTS,
    MOVIE_FILE,
    MOVIES,
    RENTALS,
    read_table,
    working_copy,
)
from tablewright.session import run_concurrently
from tablewright.sources.scratch import materialize
from tablewright.sources.warehouse import Publication

GENRE_SUGGESTIONS = "genre_suggestions"
GENRE_QUALITY = "genre_suggestion_quality"
RECOMMENDATIONS = "recommendations"
RECOMMENDATION_QUALITY = "recommendation_quality"

# Labelled movies whose ID is a multiple of this are held out to measure accuracy.
TEST_SPLIT_MODULUS = 5

# Rentals on or after this date are held out to count recommendation hits.
EVALUATION_START = date(2025, 7, 1)

MOVIES_PER_CUSTOMER = 10

_log = logging.getLogger(__name__)


def store_genre_suggestions(publication: Publication, raw_movies: DataFrame) -> None:
    """Train a classifier on plot text and store every movie's predicted first-listed genre."""
    documents = (
        with_movie_id(raw_movies)
        .filter("movie_id IS NOT NULL")
        .select(
            F.col("movie_id").alias("id"),
            clean_text(F.substring_index("genre", ",", 1)).alias("label"),
            F.concat_ws(" ", "plot", "fullplot").alias("text"),
        )
    )
    split = F.when(F.isnull("label"), "unlabelled").when(
        F.col("id") % TEST_SPLIT_MODULUS == 0, "test"
    )
    movies = documents.groupBy("id").agg(F.min("label").alias("label"))
    movies, texts = run_concurrently(
        publication.spark,
        [
            lambda: materialize(
                movies.withColumn("split_name", split.otherwise("train"))
            ),
            lambda: materialize(documents.select("id", "text").distinct()),
        ],
    )
    train_movies = movies.filter("split_name = 'train'")
    label_counts = train_movies.groupBy("label").count()
    (majority_label,) = label_counts.selectExpr(
        "min(struct(-count, label)).label"
    ).first()
    examples = lookup(repartition_small_input(texts), train_movies, "id")
    predictions = predict_labels(
        examples,
        texts,
        majority_label,
        tune_feature_threshold(examples, majority_label),
    )
    publication.replace(
        GENRE_SUGGESTIONS,
        movies.join(predictions, "id").selectExpr(
            "id AS movie_id",
            "split_name",
            "label AS known_genre",
            "prediction AS predicted_genre",
        ),
    )
    test_predictions = publication.read(GENRE_SUGGESTIONS).filter("split_name = 'test'")
    metrics = test_predictions.withColumn(
        "commonest", F.lit(majority_label)
    ).selectExpr(
        "count(*) AS test_movies",
        "avg(int(known_genre = predicted_genre)) AS accuracy",
        "avg(int(known_genre = commonest)) AS baseline_accuracy",
    )
    _report_quality(publication, GENRE_QUALITY, metrics)


def store_recommendations(
    publication: Publication, cutoff_date: date = EVALUATION_START
) -> None:
    """Store recommendations from rentals before ``cutoff_date`` and count hits on the rest."""
    rentals = publication.read(RENTALS.name).filter("rental_date IS NOT NULL")
    valid_rentals = rentals
    for foreign_key in RENTALS.references:
        parent_keys = publication.read(foreign_key.parent.name).select(
            foreign_key.column
        )
        valid_rentals = lookup(
            valid_rentals,
            parent_keys,
            foreign_key.column,
            "left_semi",
            keys_like=rentals,
        )
    interactions = materialize(
        valid_rentals.groupBy(
            F.col("customer_id").alias("user"),
            F.col("movie_id").alias("item"),
            (F.col("rental_date") < F.lit(cutoff_date)).alias("is_past"),
        ).agg(F.count("*").alias("uses"))
    )
    history = interactions.filter("is_past").drop("is_past")
    model_recs, baseline_recs = run_concurrently(
        publication.spark,
        [
            lambda: materialize(recommend(history, MOVIES_PER_CUSTOMER)),
            lambda: materialize(recommend_popular(history, MOVIES_PER_CUSTOMER)),
        ],
    )
    publication.replace(
        RECOMMENDATIONS, model_recs.toDF("customer_id", "place", "movie_id", "score")
    )
    hits = (
        prepend_literal_columns(model_recs, model="learned")
        .union(prepend_literal_columns(baseline_recs, model="popular"))
        .join(interactions.filter("NOT is_past"), ["user", "item"], "left_semi")
        .selectExpr(
            "count_if(model = 'learned') AS hits",
            "count_if(model = 'popular') AS baseline_hits",
        )
    )
    _report_quality(publication, RECOMMENDATION_QUALITY, hits)


def suggest_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted genre, and the known genre if any, for every movie in the movie file."""
    warehouse = working_copy(spark, data_dir)
    with warehouse.publish() as publication:
        store_genre_suggestions(publication, read_table(spark, data_dir, MOVIE_FILE))
    return warehouse.read(GENRE_SUGGESTIONS)


def recommend_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten ranked recommendations per customer, excluding movies they have already rented."""
    warehouse = working_copy(spark, data_dir, RENTALS, ACCOUNTS, MOVIES)
    with warehouse.publish() as publication:
        store_recommendations(publication)
    return warehouse.read(RECOMMENDATIONS)


def _report_quality(publication: Publication, table: str, metrics: DataFrame) -> None:
    publication.replace(table, metrics)
    _log.info("%s: %s", table, publication.read(table).first().asDict())
