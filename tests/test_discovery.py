"""Test that the optimized discovery algorithms match brute-force results."""

import random
from collections import Counter, defaultdict
from itertools import combinations, product

import pytest

from tablewright import TableSpec
from tablewright.operators import structure
from tablewright.operators.column_groups import Bounds, ColumnGroups
from tablewright.operators.components import connected_components
from tablewright.operators.decompose import decompose
from tablewright.operators.dependencies import find_minimal_keys
from tablewright.operators.duplicates import find_name_variants
from tablewright.plans import discovery
from tests.support import to_multiset, make_df


def edit_distance(left, right):
    costs = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_costs, costs = costs, [i]
        for j, right_char in enumerate(right):
            costs.append(
                min(
                    costs[-1] + 1,
                    prev_costs[j + 1] + 1,
                    prev_costs[j] + (left_char != right_char),
                )
            )
    return costs[-1]


@pytest.mark.parametrize("row_count", [1, 6, 15, 200])
def test_minimal_keys_match_brute_force_search(spark, row_count):
    rng, columns = random.Random(row_count), "abcdef"
    rows = [
        tuple(rng.choice([None, "", "x"]) for _ in columns) for _ in range(row_count)
    ] * 2
    expected = []
    for size in range(1, len(columns) + 1):
        for candidate in combinations(range(len(columns)), size):
            is_key = len(
                {tuple(row[index] for index in candidate) for row in rows}
            ) == len(set(rows))
            if is_key and not any(set(key) < set(candidate) for key in expected):
                expected.append(candidate)
    actual = find_minimal_keys(
        make_df(spark, TableSpec.of_text("t", columns).schema, rows)
    )
    assert sorted(actual) == sorted(
        [columns[index] for index in key] for key in expected
    )


def test_name_variants_are_all_pairs_within_edit_distance_one(spark):
    rng = random.Random(1)
    names = list(
        dict.fromkeys(
            "".join(rng.choices("aAbé😀", k=rng.randrange(6))) for _ in range(300)
        )
    )
    expected = [
        (left_id, right_id, left_name, right_name, distance)
        for (left_id, left_name), (right_id, right_name) in combinations(
            enumerate(names), 2
        )
        if (distance := edit_distance(left_name.lower(), right_name.lower())) <= 1
    ]
    df = make_df(spark, "id long, name string", enumerate(names + names))
    assert to_multiset(find_name_variants(df, "id", "name")) == to_multiset(expected)


def test_connected_components_handles_long_chains_stars_and_cycles(spark):
    chain = [(n, n + 1) for n in range(400)]
    star = [(1000, n) for n in range(1001, 1200)]
    edges = [*chain, *star, (-1, -2), (-2, -3), (-3, -1), (-1, -2), (-9, -9)]
    nodes_by_component = {}
    components_df = connected_components(
        make_df(spark, "source long, target long", edges)
    )
    for node, component in components_df.collect():
        nodes_by_component.setdefault(component, []).append(node)
    expected = [[-3, -2, -1], [*range(401)], [*range(1000, 1200)]]
    assert sorted(map(sorted, nodes_by_component.values())) == expected


def test_decompose_finds_multivalued_columns_and_chained_approximate_dependencies(
    spark, warehouse
):
    rng = random.Random(2)
    rows = [
        (
            str(n),
            f"city {n % 20}",
            f"state {n % 10}",
            f"land {n % 2}",
            f"one, {n}",
            " , ".join(rng.sample("abcde", 2)),
        )
        for n in range(200)
    ]
    rows += [rows[0], ("200", "city 0", "state 1", "land 1", "", " ,"), (None,) * 6]
    schema = TableSpec.of_text(
        "t", ["id", "city", "state", "land", "remark", "tags"]
    ).schema
    with warehouse.publish() as publication:
        tables_df = decompose(publication, "t", make_df(spark, schema, rows))
    assert to_multiset(
        tables_df.select("table_name", "kind", "natural_key", "refers_to", "row_count")
    ) == to_multiset(
        [
            ("t", "entity", "id", "t_city", 202),
            ("t_city", "lookup", "city", "t_state", 22),
            ("t_state", "lookup", "state", None, 11),
            ("t_tags", "dimension", "name", None, 6),
            ("t_tags_links", "links", None, "t, t_tags", 402),
        ]
    )
    assert warehouse.read("t").columns == [
        "t_row_id",
        "id",
        "remark",
        "row_copies",
        "t_city_id",
    ]


def test_decompose_finds_composite_keys_and_determinants(spark, warehouse):
    rng = random.Random(3)
    prices = {pair: rng.randrange(1_000) for pair in product(range(5), range(4))}
    rows = [
        (
            str(shop),
            str(kind),
            str(day),
            f"owner {shop % 3}",
            str(prices[shop, kind] % 7),
        )
        for shop, kind, day in product(range(5), range(4), range(30))
    ]
    schema = TableSpec.of_text("t", ["shop", "kind", "day", "owner", "price"]).schema
    with warehouse.publish() as publication:
        tables_df = decompose(publication, "t", make_df(spark, schema, rows))
    assert to_multiset(
        tables_df.select("table_name", "natural_key", "column_names", "row_count")
    ) == to_multiset(
        [
            ("t", "shop, kind, day", "t_row_id, day, row_copies, t_shop_kind_id", 600),
            ("t_shop_kind", "shop, kind", "t_shop_kind_id, kind, price, t_shop_id", 20),
            ("t_shop", "shop", "t_shop_id, shop, owner", 5),
        ]
    )


def transitive_dependencies_reference(df):
    """Find, by brute force, non-key column sets that determine a non-constant, non-prime column."""
    rows = df.collect()
    indices = range(len(df.columns))
    column_sets = [
        frozenset(subset)
        for size in indices
        for subset in combinations(indices, size + 1)
    ]
    distinct_counts = {
        cols: len({tuple(row[i] for i in cols) for row in rows}) for cols in column_sets
    }
    superkeys = [cols for cols in column_sets if distinct_counts[cols] == len(rows)]
    prime_indices = {
        i
        for key in superkeys
        if not any(other < key for other in superkeys)
        for i in key
    }
    candidate_indices = [
        i
        for i in indices
        if i not in prime_indices and distinct_counts[frozenset([i])] > 1
    ]
    return [
        (cols, i)
        for cols in column_sets
        for i in candidate_indices
        if i not in cols
        and distinct_counts[cols | {i}] == distinct_counts[cols] < len(rows)
    ]


def run_decomposition(warehouse, columns, rows):
    string_rows = [list(map(str, row)) for row in rows]
    flat_df = make_df(
        warehouse.spark, TableSpec.of_text("t", columns).schema, string_rows
    )
    with warehouse.publish() as publication:
        tables = decompose(publication, "t", flat_df).collect()
    for table in (table for table in tables if table.kind in ("entity", "lookup")):
        assert not transitive_dependencies_reference(
            warehouse.read(table.table_name).drop("row_copies")
        )
    return {
        table.table_name: (table.natural_key, table.key_violations) for table in tables
    }


def test_decompose_finds_wide_and_high_cardinality_determinants(warehouse):
    rng = random.Random(4)
    triples = [rng.choices(range(4), k=3) for _ in range(1_000)]
    rows = [
        (n, n % 600, n % 600 // 7, *triple, sum(triple) % 4)
        for n, triple in enumerate(triples)
    ]
    actual = run_decomposition(
        warehouse, ["id", "zip", "city", "a", "b", "c", "total"], rows
    )
    assert actual == {"t": ("id", 0), "t_zip": ("zip", 0), "t_a_b_c": ("a, b, c", 0)}


@pytest.mark.parametrize("seed", [1, 2])
def test_decompose_reaches_third_normal_form_with_spurious_dependencies(
    warehouse, seed
):
    rng = random.Random(seed)
    rows = [(n, *(rng.randrange(size) for size in (2, 2, 3, 3, 6))) for n in range(10)]
    assert len(run_decomposition(warehouse, "kabcde", [*rows, (10, *rows[0][1:])])) > 1


def test_decompose_reports_violations_of_approximate_keys_and_dependencies(warehouse):
    rows = [(n, n % 10, n % 5, f"{n % 3},{n % 4}") for n in range(200)]
    rows += [(0, 0, 0, "1,1"), (200, 0, 1, "1,1")]
    actual = run_decomposition(warehouse, ["id", "city", "state", "tags"], rows)
    assert [actual[name] for name in ("t", "t_id", "t_city")] == [
        ("id", 1),
        ("id", 0),
        ("city", 1),
    ]


def test_decompose_flat_tables_extracts_link_and_location_tables(spark, medium_dir):
    tables_df = discovery.decompose_flat_tables(spark, medium_dir)
    names = {table.table_name for table in tables_df.collect()}
    assert {
        f"movies_raw_{column}_links" for column in ("genre", "director", "language")
    } <= names
    assert {"customer_master_city", "customer_master_state"} <= names
    assert (
        not {"movies_raw_plot", "movies_raw_title", "customer_master_customer_name"}
        & names
    )


@pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir"])
def test_decompose_flat_tables_handles_edge_case_and_empty_inputs(
    spark, request, folder
):
    tables_df = discovery.decompose_flat_tables(spark, request.getfixturevalue(folder))
    assert tables_df.filter("kind = 'entity'").count() == 2


@pytest.fixture(scope="module")
def loosely_related(spark):
    """Build a DataFrame with an approximate key and an approximate ``city -> state`` dependency.

    All other columns are independent.
    """
    rng = random.Random(5)
    rows = [
        (n % 1_950, city := rng.randrange(200), city % 20 if n % 99 else None)
        + tuple(rng.randrange(size) for size in (40, 60, 300, 3_000))
        for n in range(2_000)
    ]
    return make_df(
        spark, "id long, city long, state long, a long, b long, c long, d long", rows
    )


def test_column_group_stats_match_brute_force_counts(loosely_related):
    groups = ColumnGroups(loosely_related)
    rows = loosely_related.collect()
    column_sets = [
        determinant
        for size in range(3)
        for determinant in combinations(groups.columns, size)
    ]
    candidates = [
        (determinant, name)
        for determinant in column_sets
        for name in groups.columns
        if name not in determinant
    ]
    bounds = dict(zip(column_sets, groups.repeat_bounds(column_sets), strict=True))
    for (determinant, dependent), fit in zip(
        candidates, groups.fits(candidates), strict=True
    ):
        counts_by_group = defaultdict(Counter)
        for row in rows:
            counts_by_group[tuple(row[column] for column in determinant)][
                row[dependent]
            ] += 1
        consistent_count = sum(
            max(counts.values()) for counts in counts_by_group.values()
        )
        assert fit == (len(rows) - len(counts_by_group), len(rows) - consistent_count)
        assert bounds[determinant].least <= fit.repeats <= bounds[determinant].most


def test_pruning_skips_candidates_without_changing_result(loosely_related, monkeypatch):
    evaluated, original_fits = [], ColumnGroups.fits

    def spy_fits(groups, candidates):
        evaluated.extend(candidates)
        return original_fits(groups, candidates)

    monkeypatch.setattr(ColumnGroups, "fits", spy_fits)
    result = structure.discover_structure(loosely_related)
    count_with_pruning = len(evaluated)
    evaluated.clear()
    monkeypatch.setattr(
        ColumnGroups,
        "repeat_bounds",
        lambda _, column_sets: [Bounds(0, 1e9)] * len(column_sets),
    )
    assert structure.discover_structure(loosely_related) == result
    assert "state" in result.dependencies[("city",)] and result.near_keys == [("id",)]
    assert count_with_pruning < len(evaluated) / 3
