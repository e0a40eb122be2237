"""Detect exact and fuzzy duplicates before adding a unique constraint."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import named
from tablewright.operators.components import connected_components
from tablewright.operators.skew import key_hash, lookup, with_size_stats
from tablewright.sources.scratch import materialize


def find_duplicate_candidates(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return all rows duplicated on ``columns``, plus rare false positives from hash collisions.

    Only hashes are grouped, making this a cheap prefilter for an exact check if duplicates are few.
    """
    hashed = df.withColumn("_digest", key_hash(columns))
    duplicate_hashes = with_size_stats(
        hashed.groupBy("_digest").count().filter("count > 1").select("_digest")
    )
    return lookup(hashed, duplicate_hashes, "_digest", "left_semi").drop("_digest")


def cluster_by_shared_values(
    df: DataFrame, id_column: str, match_keys: Sequence[Column]
) -> DataFrame:
    """Cluster rows that share any of the non-null ``match_keys``, directly or transitively.

    Returns each id with ``group_id`` (its cluster's minimum id) and ``group_size``. Rows sharing a
    value are linked only to their minimum id, so a value shared by n rows produces n edges.
    """
    ids = df.select(named(id_column).alias("node"))
    exploded = df.select(
        named(id_column).alias("source"),
        F.posexplode(F.array(*match_keys)).alias("kind", "value"),
    ).filter("value IS NOT NULL")
    shared_values = (
        exploded.groupBy("kind", "value")
        .agg(F.min("source").alias("target"), F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    members = materialize(
        connected_components(lookup(exploded, shared_values, ["kind", "value"]))
    )
    clusters = members.groupBy("component").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    return ids.join(lookup(members, clusters, "component"), "node", "left").select(
        F.col("node").alias(id_column),
        F.expr("coalesce(group_id, node) AS group_id"),
        F.expr("coalesce(group_size, 1) AS group_size"),
    )


def find_name_variants(df: DataFrame, id_column: str, name_column: str) -> DataFrame:
    """Return all pairs of distinct names with a case-insensitive edit distance of at most 1.

    Each name is reported with its minimum id, and each pair is ordered by id.
    """
    names = materialize(
        df.groupBy(named(name_column).alias("name"))
        .agg(F.min(named(id_column)).alias("id"))
        .withColumn("text", F.lower("name"))
    )
    normalized = names.groupBy("text").agg(
        F.min("id").alias("id"), F.count("*").alias("spellings")
    )
    case_variants = normalized.filter("spellings > 1").selectExpr(
        "text", "text AS other_text", "0 AS distance"
    )
    pairs = materialize(
        case_variants.union(
            _find_single_edit_pairs(normalized).withColumn("distance", F.lit(1))
        )
    )
    left_names = names.selectExpr("text", "struct(id, name) AS one")
    right_names = names.selectExpr("text AS other_text", "struct(id, name) AS other")
    return (
        lookup(
            lookup(pairs, left_names, "text"),
            right_names,
            "other_text",
            keys_like=pairs,
        )
        .filter("distance = 1 OR one.id < other.id")
        .selectExpr(
            "least(one, other) AS low", "greatest(one, other) AS high", "distance"
        )
        .selectExpr(
            "low.id AS first_id",
            "high.id AS second_id",
            "low.name AS first_name",
            "high.name AS second_name",
            "distance",
        )
    )


def find_edit_candidates(texts: DataFrame) -> DataFrame:
    """Return the ``id`` and ``other_id`` of distinct strings that may be one edit apart.

    Each string yields a wildcard pattern ``prefix?suffix`` per character and per insertion point.
    Two strings are one edit apart if and only if a character pattern of one is a pattern of the
    other. Joining on patterns thus finds every pair, and only hash collisions give false positives.
    """
    patterns = (
        texts.selectExpr("id", "text", "explode(sequence(0, 2 * length(text))) AS slot")
        .selectExpr("id", "text", "int(slot div 2) AS cut", "slot & 1 AS letters")
        .selectExpr(
            "id",
            "letters",
            "xxhash64(cut, left(text, cut), substring(text, cut + letters + 1)) AS pattern",
        )
    )
    left_patterns = patterns.filter("letters = 1").select("pattern", "id")
    right_patterns = patterns.withColumnRenamed("id", "other_id")
    return lookup(left_patterns, right_patterns, "pattern").filter(
        "letters = 0 OR id < other_id"
    )


def _find_single_edit_pairs(texts: DataFrame) -> DataFrame:
    """Return each unordered pair of distinct strings with edit distance 1."""
    return (
        find_edit_candidates(texts)
        .selectExpr("least(id, other_id) AS id", "greatest(id, other_id) AS other_id")
        .distinct()
        .join(texts.select("id", "text"), "id")
        .join(texts.selectExpr("id AS other_id", "text AS other_text"), "other_id")
        .filter("levenshtein(text, other_text, 1) = 1")
        .select("text", "other_text")
    )
