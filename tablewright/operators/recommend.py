"""Item recommendations based on user segments.

Users are clustered by interaction history (a mixture of multinomials, fitted by hard EM), and each
is recommended their segment's top unseen items. Cost is linear in the size of the history and the
catalog: there is no user-item or item-item cross join.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.operators.ordering import Timeline
from tablewright.operators.skew import lookup, repartition_small_input
from tablewright.sources.scratch import materialize

SEGMENTS = 32
PASSES = 3

# Weight of the global popularity prior, as a fraction of an average segment's interactions.
_POPULARITY_PRIOR_WEIGHT = 0.5

# A user's history and candidate ranks are processed in chunks of about this size.
_MAX_BASKET_SIZE = 256

# Chunk id of a basket that holds a user's entire history.
_UNSPLIT_BASKET = 0

# Small counts and their derived weights take a few bits on disk but eight bytes in memory.
_lookup = partial(lookup, expansion=32)


def recommend(
    history: DataFrame, top_k: int, num_segments: int = SEGMENTS, passes: int = PASSES
) -> DataFrame:
    """Return the ``top_k`` unseen items per ``user``, with ``place`` and ``score``.

    ``history`` has one row per ``user`` and ``item``. It is read several times, so materialize it
    first. The score is the probability that the segment's next interaction is with that item.
    """
    user_counts = materialize(_count_items_per_user(history))
    baskets = materialize(_build_baskets(history, user_counts))
    user_segments = user_counts.withColumn(
        "segment", F.pmod(F.hash("user"), F.lit(num_segments))
    )
    for _ in range(passes):
        user_segments = materialize(
            _reassign_segments(
                _explode_baskets(baskets, user_segments), history, num_segments
            )
        )
    item_weights, totals = _smoothed_item_counts(
        _explode_baskets(baskets, user_segments), num_segments
    )
    scores = item_weights.select(
        "item", F.posexplode("weights").alias("segment", "weight")
    ).select(
        "segment",
        "item",
        (F.col("weight") / F.get(F.lit(totals), "segment")).alias("score"),
    )
    return _top_unseen_items(scores, user_segments, baskets, top_k)


def recommend_popular(history: DataFrame, top_k: int) -> DataFrame:
    """Return a popularity baseline: each user's ``top_k`` unseen items by total ``uses``."""
    scores = history.groupBy("item").agg(F.sum("uses").cast("double").alias("score"))
    global_segment = F.lit(0).alias("segment")
    user_counts = materialize(_count_items_per_user(history))
    return _top_unseen_items(
        materialize(scores.select("*", global_segment)),
        user_counts.select("*", global_segment),
        materialize(_build_baskets(history, user_counts)),
        top_k,
    )


def generate_candidate_ranks(user_segments: DataFrame, top_k: int) -> DataFrame:
    """Generate ``rank`` 1 to ``seen + top_k`` per user, spreading heavy users across tasks."""
    chunk_starts = user_segments.selectExpr(
        "*",
        f"seen + {top_k} AS last",
        f"explode(sequence(1L, seen + {top_k}, {_MAX_BASKET_SIZE}L)) AS first",
    )
    return chunk_starts.repartition("user", "first").selectExpr(
        "`user`",
        "segment",
        f"explode(sequence(first, least(first + {_MAX_BASKET_SIZE - 1}, last))) AS rank",
    )


def _count_items_per_user(history: DataFrame) -> DataFrame:
    return history.groupBy("user").agg(F.count("*").alias("seen"))


def _build_baskets(history: DataFrame, user_counts: DataFrame) -> DataFrame:
    """Group the history by user once, so each pass joins a row per basket, not per interaction."""
    heavy_users = materialize(user_counts.filter(F.col("seen") > _MAX_BASKET_SIZE))
    chunk_id = F.coalesce(
        F.pmod(F.hash("item"), F.ceil(F.col("seen") / _MAX_BASKET_SIZE)) + 1,
        F.lit(_UNSPLIT_BASKET),
    )
    history_with_counts = _lookup(
        history, heavy_users, "user", "left", spread_by=["item"]
    )
    chunks = history_with_counts.withColumn("piece", chunk_id).repartition(
        "user", "piece"
    )
    items = F.sort_array(F.collect_list("item")).alias("items")
    return chunks.groupBy("user", "piece").agg(items)


def _explode_baskets(baskets: DataFrame, user_segments: DataFrame) -> DataFrame:
    segmented_baskets = _lookup(
        repartition_small_input(baskets),
        user_segments,
        "user",
        keys_like=baskets,
        spread_by=["piece"],
    )
    return segmented_baskets.select(
        *user_segments.columns, F.explode("items").alias("item")
    )


def _smoothed_item_counts(
    interactions: DataFrame, num_segments: int
) -> tuple[DataFrame, list[float]]:
    """Return each item's smoothed user count per segment, and the total for each segment."""
    weights_sql = ", ".join(
        f"count_if(segment = {segment}) + count(*) * {_POPULARITY_PRIOR_WEIGHT / num_segments}D"
        for segment in range(num_segments)
    )
    item_weights = materialize(
        interactions.groupBy("item").agg(F.expr(f"array({weights_sql}) AS weights"))
    )
    totals = item_weights.selectExpr(
        *(f"sum(weights[{segment}])" for segment in range(num_segments))
    ).first()
    return item_weights, [total or 1.0 for total in totals]


def _reassign_segments(
    interactions: DataFrame, history: DataFrame, num_segments: int
) -> DataFrame:
    """Assign each user to the segment that maximises the likelihood of their history.

    A user's own interactions are excluded from their current segment's counts, which would
    otherwise bias the assignment towards that segment.
    """
    item_weights, totals = _smoothed_item_counts(interactions, num_segments)
    log_weights_sql = ", ".join(
        f"sum(ln(weights[{segment}] - int(segment = {segment})))"
        for segment in range(num_segments)
    )
    seen_count = F.col("seen")

    def log_likelihood(total: Column, segment: Column) -> Column:
        own_count = F.when(F.col("segment") == segment, seen_count).otherwise(0)
        return F.get("fit", segment) - seen_count * F.ln(total - own_count)

    log_likelihoods = F.transform(F.lit(totals), log_likelihood)
    return (
        _lookup(interactions, item_weights, "item", keys_like=history)
        .groupBy("user", "seen", "segment")
        .agg(F.expr(f"array({log_weights_sql}) AS fit"))
        .select("user", "seen", log_likelihoods.alias("likelihoods"))
        .selectExpr(
            "`user`",
            "seen",
            "int(array_position(likelihoods, array_max(likelihoods))) - 1 AS segment",
        )
    )


def _top_unseen_items(
    scores: DataFrame, user_segments: DataFrame, baskets: DataFrame, top_k: int
) -> DataFrame:
    """Return each user's exact top unseen items, always in the segment's top ``seen + top_k``."""
    top_scores = materialize(_top_segment_scores(scores, user_segments, top_k))
    candidates = top_scores.withColumn("descending", -F.col("score"))
    timeline = Timeline(candidates, ["segment"], ["descending", "item"])
    ranked_items = materialize(timeline.number(candidates, "rank").drop("descending"))
    light_user_items = _top_items_for_light_users(
        ranked_items, user_segments, baskets, top_k
    )
    return light_user_items.union(
        _top_items_for_heavy_users(ranked_items, user_segments, baskets, top_k)
    )


def _top_segment_scores(
    scores: DataFrame, user_segments: DataFrame, top_k: int
) -> DataFrame:
    """Drop items that score too low to be recommended even to the segment's most active user."""
    max_ranks = user_segments.groupBy("segment").agg(
        (F.max("seen") + top_k).alias("depth")
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy("segment").orderBy(F.desc("score"))
    )
    score_thresholds = (
        scores.groupBy("segment", "score")
        .count()
        .withColumn("better", cumulative_count - F.col("count"))
        .join(F.broadcast(max_ranks), "segment")
        .filter("better < depth")
        .groupBy("segment")
        .agg(F.min("score").alias("lowest"))
    )
    return (
        scores.join(F.broadcast(score_thresholds), "segment")
        .filter("score >= lowest")
        .drop("lowest")
    )


def _top_items_for_light_users(
    ranked_items: DataFrame, user_segments: DataFrame, baskets: DataFrame, top_k: int
) -> DataFrame:
    """For users with a short history, exclude seen items from the segment's fixed-size top list."""
    segment_top_items = (
        ranked_items.filter(F.col("rank") <= _MAX_BASKET_SIZE + top_k)
        .groupBy("segment")
        .agg(F.expr("sort_array(collect_list(struct(rank, item, score))) AS best"))
        .selectExpr("segment", "best.item AS favourites", "best.score AS scores")
    )
    unsplit_baskets = baskets.filter(F.col("piece") == _UNSPLIT_BASKET)
    unseen_sql = f"slice(array_except(slice(favourites, 1, int(seen) + {top_k}), items), 1, {top_k})"
    return (
        unsplit_baskets.join(user_segments.hint("merge"), "user")
        .join(F.broadcast(segment_top_items), "segment")
        .selectExpr("*", f"posexplode({unseen_sql}) AS (index, item)")
        .selectExpr(
            "`user`",
            "index + 1 AS place",
            "item",
            "element_at(scores, int(array_position(favourites, item))) AS score",
        )
    )


def _top_items_for_heavy_users(
    ranked_items: DataFrame, user_segments: DataFrame, baskets: DataFrame, top_k: int
) -> DataFrame:
    candidate_ranks = generate_candidate_ranks(
        user_segments.filter(F.col("seen") > _MAX_BASKET_SIZE), top_k
    )
    seen_items = baskets.filter(F.col("piece") != _UNSPLIT_BASKET).select(
        "user", F.explode("items").alias("item")
    )
    final_rank = F.row_number().over(Window.partitionBy("user").orderBy("rank"))
    return (
        _lookup(candidate_ranks, ranked_items, ["segment", "rank"])
        .join(seen_items.hint("merge"), ["user", "item"], "left_anti")
        .select("user", final_rank.alias("place"), "item", "score")
        .filter(F.col("place") <= top_k)
    )
