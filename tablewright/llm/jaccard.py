"""Exact Jaccard self-join on word shingles using a token-group matrix (Li, Yu and Koudas, 2021).

Similar sets are partitioned into small groups, and each group is stored with the union of its
tokens. A query's overlap with that union is an upper bound on its similarity to every member, so
members are only compared if the bound reaches the threshold. The matrix is an inverted index on
tokens that selects the candidate groups for each query.

Near duplicates of one text produce quadratically many edges, but a few suffice to connect them.
`find_similarity_components` therefore runs two passes. First, each set is compared only with the
representatives of its MinHash clusters, and the resulting connected components form *families*.
The sets are then regrouped by family, and the full search runs between different families. Hashing
only affects how the work is partitioned, never whether two sets match.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.llm.frames import (
    pack_passthrough_columns,
    prefilter_by_keys,
    store,
    materialize_and_cleanup,
)
from tablewright.llm.shingle_sets import (
    DOCUMENT_KEY,
    build_document_sets,
    linkable_sets,
)
from tablewright.operators.components import connected_components
from tablewright.operators.skew import lookup

# A set joins one cluster for each of its lowest tokens. Similar sets almost certainly share one.
_CLUSTERS_PER_SET = 8
_GROUP_SETS = 32
_GROUP_TOKENS = 2**17
# A query row includes its full token set, so it costs as much as this many ordinary rows in a join.
_QUERY_WEIGHT = 500


class SimilarPairs(NamedTuple):
    """Similarity join result with exact duplicates collapsed into equivalence classes.

    ``members`` maps each row's ``doc_id`` to its ``class_id``, the smallest id with the same set.
    ``pairs`` has one row per edge: ``class_id``, a greater ``other_id`` and their ``jaccard``.
    """

    members: DataFrame
    pairs: DataFrame


def find_similarity_components(
    docs: DataFrame, width: int = 5, percent: int = 75
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for every row of ``docs``.

    Each document is represented by its distinct shingles of ``width`` words, ASCII-lowercased; a
    shorter text is a single shingle. Two documents share an edge if their Jaccard similarity is at
    least ``percent``, and ``component_id`` is the smallest id in the connected component. A text
    that is null or has no words has an empty set and matches nothing. A row with a null id also
    matches nothing and gets a null component. Duplicate rows are preserved, and other columns are
    ignored.
    """
    labelled = _assign_component_ids(docs, width, percent)
    return labelled.select("doc_id", F.col("size").alias("n_shingles"), "component_id")


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 75
) -> DataFrame:
    """Keep the row with the smallest id in each component from `find_similarity_components`.

    All columns are preserved. Rows with a null id or no words belong to no group and are kept.
    Rows with the same id and text are deduplicated, while rows that share only the id are evaluated
    independently. Empty input produces empty output.
    """
    duplicate_flags = (
        _assign_component_ids(docs, width, percent)
        .groupBy(*DOCUMENT_KEY)
        .agg(
            F.expr("any(doc_id != component_id) AS copy"),
            F.expr("count(*) > 1 AS repeated"),
        )
    )
    duplicate_keys = store(duplicate_flags.filter("copy OR repeated"))
    candidates, unaffected = prefilter_by_keys(
        docs.select(*_document_key_columns(), pack_passthrough_columns(docs, None, [])),
        duplicate_keys,
        DOCUMENT_KEY,
    )
    key_window = Window.partitionBy(*DOCUMENT_KEY).orderBy(F.xxhash64(F.to_json("row")))
    deduplicated = candidates.withColumn(
        "place", F.row_number().over(key_window)
    ).filter("place = 1")
    originals = deduplicated.join(
        duplicate_keys.filter("copy"), DOCUMENT_KEY, "left_anti"
    )
    return unaffected.select("row.*").union(originals.select("row.*"))


def find_similar_pairs(
    docs: DataFrame, width: int = 5, percent: int = 75
) -> SimilarPairs:
    """Return all similar pairs of distinct sets, as defined by `find_similarity_components`.

    The result grows with the number of edges, so prefer components for deduplication.
    """
    texts, documents = _prepare_documents(docs, width, percent)

    def build_edges() -> DataFrame:
        sets = store(linkable_sets(texts, documents, width, percent))
        return _find_similarity_edges(
            sets.withColumn("family", F.get("tokens", 0)), percent, within_families=True
        )

    members = store(_with_min_id(documents, F.col("set_id"), "class_id"))
    classes = members.select("set_id", "class_id").dropna().distinct()
    edges = materialize_and_cleanup(build_edges)
    for endpoint in ("source", "target"):
        edges = lookup(edges, classes.toDF(endpoint, f"{endpoint}_id"), endpoint)
    pairs = edges.selectExpr(
        "least(source_id, target_id) AS class_id",
        "greatest(source_id, target_id) AS other_id",
        "jaccard",
    )
    return SimilarPairs(members.select("doc_id", "class_id"), pairs.distinct())


def _document_key_columns() -> tuple[Column, Column]:
    return F.col("doc_id").cast("long"), F.xxhash64("text").alias("variant")


def _prepare_documents(
    docs: DataFrame, width: int, percent: int
) -> tuple[DataFrame, DataFrame]:
    if width < 1 or not 0 < percent <= 100:
        raise ValueError(
            "Shingles need a word or more, and percent must be from 1 to 100."
        )
    texts = docs.select("text", *_document_key_columns())
    return texts, store(build_document_sets(texts, width))


def _assign_component_ids(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Return each row's ``doc_id``, ``variant``, shingle set ``size`` and ``component_id``."""
    texts, documents = _prepare_documents(docs, width, percent)
    components = materialize_and_cleanup(
        partial(_compute_components, texts, documents, width, percent)
    )
    with_components = lookup(documents, components, "set_id", "left")
    return _with_min_id(
        with_components, F.coalesce("component", "set_id"), "component_id"
    )


def _with_min_id(documents: DataFrame, group: Column, name: str) -> DataFrame:
    """Add the minimum id per ``group`` as column ``name``. Unmatched rows keep their own id."""
    is_linkable = F.expr("size > 0 AND doc_id IS NOT NULL")
    grouped = store(documents.withColumn("group", F.when(is_linkable, group)))
    id_ranges = (
        grouped.dropna(subset="group")
        .groupBy("group")
        .agg(F.min("doc_id"), F.max("doc_id"))
    )
    duplicate_groups = id_ranges.toDF("group", name, "last_id").filter(
        f"{name} < last_id"
    )
    return lookup(grouped, duplicate_groups, "group", "left").withColumn(
        name, F.coalesce(name, "doc_id")
    )


def _compute_components(
    texts: DataFrame, documents: DataFrame, width: int, percent: int
) -> DataFrame:
    """Return the connected ``component`` of each ``set_id`` that may have an edge."""
    sets = materialize_and_cleanup(
        partial(linkable_sets, texts, documents, width, percent)
    )
    families = connected_components(_find_seed_edges(sets, percent)).toDF(
        "set_id", "family"
    )
    with_families = sets.join(families, "set_id", "left")
    with_families = store(
        with_families.withColumn("family", F.coalesce("family", "set_id"))
    )
    cross_edges = _find_similarity_edges(with_families, percent, within_families=False)
    merged = connected_components(
        cross_edges.selectExpr("family AS source", "other_family AS target")
    )
    merged = merged.withColumnRenamed("node", "family")
    labelled = lookup(
        with_families.select("set_id", "family"), merged, "family", "left"
    )
    return labelled.select(
        "set_id", F.coalesce("component", "family").alias("component")
    )


def _find_seed_edges(sets: DataFrame, percent: int) -> DataFrame:
    """Find edges between each set and the representatives of its clusters.

    Representatives are the likeliest matches: the sets with the fewest private tokens, such as the
    original of many copies, and the smallest sets, which match most easily on a shared passage.
    """
    cluster = F.explode(F.slice("tokens", 1, _CLUSTERS_PER_SET)).alias("cluster")
    clustered = store(sets.select("set_id", "size", "private", cluster))

    def top_n(n: int, *order_by: str) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy("cluster").orderBy(*order_by, "set_id")
        )
        return clustered.withColumn("place", rank).filter(F.col("place") <= n)

    representatives = (
        top_n(2, "private", "size")
        .union(top_n(1, "size", "private"))
        .groupBy("cluster")
    )
    seed_groups = representatives.agg(
        F.sort_array(F.collect_set("set_id")).alias("ids")
    ).filter("size(ids) > 1")
    seed_groups = store(seed_groups.withColumn("shelf", F.xxhash64("ids")))
    members = seed_groups.select("shelf", F.explode("ids").alias("set_id")).distinct()
    queries = (
        lookup(clustered, seed_groups.drop("ids"), "cluster")
        .select("shelf", "set_id")
        .distinct()
    )
    groups = _groups(members.join(sets, "set_id"), "shelf")
    return store(_probe_groups(store(queries), sets, groups, percent))


def _find_similarity_edges(
    sets: DataFrame, percent: int, within_families: bool
) -> DataFrame:
    """Find all edges between ``sets`` in different families, and optionally within a family."""
    prefixes = store(_get_prefix_tokens(sets, percent, within_families))
    indexed = prefixes.filter(f"remaining * {100 + percent} >= {2 * percent} * size")
    indexed = indexed.withColumnRenamed("family", "other_family")
    candidates = _find_candidate_families(prefixes, indexed, percent)
    candidates = store(
        candidates if within_families else candidates.filter("family != other_family")
    )

    targets = indexed.select("set_id", "size", "other_family").distinct()
    layout = store(
        _plan_group_layout(targets).join(
            candidates.select("other_family").distinct(), "other_family"
        )
    )
    group = F.pmod(F.xxhash64("set_id"), "groups")
    members = lookup(targets, layout, "other_family").select(
        "set_id",
        group.alias("group"),
        F.xxhash64("other_family", F.pmod(group, "shelves")).alias("shelf"),
    )
    queries = lookup(candidates, layout, "other_family").select(
        *candidates.columns, F.expr("explode(sequence(0L, shelves - 1))").alias("shelf")
    )
    queries = queries.withColumn("shelf", F.xxhash64("other_family", "shelf"))
    return _probe_groups(
        queries, sets, _groups(members.join(sets, "set_id"), "shelf", "group"), percent
    )


def _find_candidate_families(
    prefixes: DataFrame, indexed: DataFrame, percent: int
) -> DataFrame:
    """Use prefix filtering to find the families whose groups each set must probe.

    With tokens ordered from rare to common, two similar sets must share a token in a prefix of the
    larger set and a shorter prefix of the smaller. Only the shorter prefixes are ``indexed``.
    """
    matrix = indexed.groupBy("token", "other_family").agg(
        F.min("size").alias("least"), F.max("size").alias("most")
    )
    candidates = lookup(prefixes, matrix, "token").filter(
        f"""least <= size AND 100 * most >= {percent} * size
        AND remaining * {100 + percent} >= {percent} * (size + least)"""
    )
    return candidates.select("set_id", "family", "other_family").distinct()


def _get_prefix_tokens(
    sets: DataFrame, percent: int, within_families: bool
) -> DataFrame:
    """Return each set's prefix tokens and the number of tokens ``remaining`` from each position."""
    postings = sets.select(
        "set_id", "family", "size", F.explode("tokens").alias("token")
    )
    owner_col = "set_id" if within_families else "family"
    token_stats = postings.groupBy("token").agg(
        F.count("*").alias("frequency"),
        (F.min(owner_col) < F.max(owner_col)).alias("shared"),
    )
    shared_tokens = store(token_stats.filter("shared").drop("shared"))
    frequency_window = Window.partitionBy("set_id").orderBy(
        F.desc("frequency"), "token"
    )
    remaining = F.row_number().over(frequency_window).cast("long")
    ranked = lookup(postings, shared_tokens, "token").withColumn("remaining", remaining)
    return ranked.filter(f"100 * remaining >= {percent} * size").drop("frequency")


def _plan_group_layout(targets: DataFrame) -> DataFrame:
    """Compute the number of size-bounded ``groups`` and join buckets (``shelves``) per family."""
    num_groups = F.greatest(F.count("*") / _GROUP_SETS, F.sum("size") / _GROUP_TOKENS)
    families = targets.groupBy("other_family").agg(F.ceil(num_groups).alias("groups"))
    return families.withColumn("shelves", F.ceil(F.sqrt("groups")))


def _groups(members: DataFrame, *key: str) -> DataFrame:
    """Aggregate each group's ``members``, token ``union`` and minimum set size (``least``)."""
    groups = members.groupBy(*key).agg(
        F.collect_list(F.struct("set_id", "tokens")).alias("members"),
        F.min("size").alias("least"),
    )
    return groups.withColumn("union", F.array_distinct(F.flatten("members.tokens")))


def _probe_groups(
    queries: DataFrame, sets: DataFrame, groups: DataFrame, percent: int
) -> DataFrame:
    """Prune each query's groups by their overlap bound, then compare it with the remaining members.

    The join key ``shelf`` identifies a bucket of groups, so a query is shuffled once per bucket.
    """
    size = F.col("size")

    def count_overlap(tokens: Column) -> Column:
        return F.size(F.array_intersect(tokens, "tokens")).cast("long")

    def compare_member(member: Column) -> Column:
        return F.struct(
            member["set_id"].alias("target"),
            count_overlap(member["tokens"]).alias("common"),
            (size + F.size(member["tokens"])).alias("total"),
        )

    query_sets = queries.join(sets.select("set_id", "size", "tokens"), "set_id")
    min_overlap = F.greatest(
        percent * size / 100, percent * (size + F.col("least")) / (100 + percent)
    )
    joined = lookup(
        query_sets,
        groups,
        "shelf",
        keys_like=queries,
        spread_by=["set_id"],
        row_weight=_QUERY_WEIGHT,
    )
    candidates = joined.filter(count_overlap(F.col("union")) >= F.floor(min_overlap))
    other_members = F.filter(
        "members", lambda member: member["set_id"] != F.col("set_id")
    )
    comparisons = candidates.select(
        *queries.columns, F.inline(F.transform(other_members, compare_member))
    )
    edges = comparisons.filter(f"100 * common >= {percent} * (total - common)")
    return edges.withColumnRenamed("set_id", "source").selectExpr(
        "* EXCEPT (shelf, common, total)", "common / (total - common) AS jaccard"
    )
