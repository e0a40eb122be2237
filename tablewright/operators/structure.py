"""Discovery of list columns, keys and functional dependencies in a flat, all-string table.

All exact keys and dependencies are found, with determinants of any size. Source data rarely
satisfies them exactly, so approximate ones are found too. Values are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import combinations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tablewright.functions.columns import quote_identifiers
from tablewright.functions.text import split_items
from tablewright.operators.column_groups import Bounds, ColumnGroups
from tablewright.operators.dependencies import find_minimal_uncovered_sets
from tablewright.operators.profiling import SKETCH_PRECISION, unpivot_columns
from tablewright.operators.skew import repartition_small_input
from tablewright.session import run_concurrently

Columns = tuple[str, ...]
ColumnSet = frozenset[str]
Candidate = tuple[Columns, str]

# A column is a list if at least this fraction of its cells has multiple items and splitting reduces
# its distinct count. Free text contains commas too, but its fragments do not repeat.
MIN_LIST_SHARE = 0.05

# An approximate key has at most this fraction of duplicate rows. An approximate dependency has at
# most this fraction of the violations expected by chance.
TOLERANCE = 0.1

# Below this row count, exact counts for every candidate are cheaper than building sketches first.
_MIN_ROWS_TO_SKETCH = 2_000


@dataclass(frozen=True)
class Structure:
    """A table's list columns (``lists``) and the keys and dependencies of its other ``columns``.

    ``agreements`` holds agree sets: each is exactly the columns on which some distinct rows match.
    Together they refute every exact key and dependency that does not hold. ``dependencies`` holds
    the exact and approximate ones whose determinant has too many duplicates to be an approximate key.
    """

    lists: Columns
    columns: Columns
    agreements: Collection[ColumnSet]
    dependencies: Mapping[Columns, set[str]]
    near_keys: Sequence[Columns]

    @property
    def key(self) -> Columns:
        """A smallest exact key, falling back to the best approximate key or an empty tuple."""
        keys = find_minimal_uncovered_sets(self.agreements, frozenset(self.columns))
        return next(iter([*_sort_column_sets(keys, self.columns), *self.near_keys]), ())

    def decides(self, determinant: Columns, columns: ColumnSet) -> bool:
        """Return whether ``determinant`` functionally determines ``columns``."""
        return all(
            columns <= agree_set
            for agree_set in self.agreements
            if agree_set.issuperset(determinant)
        )

    def violation(
        self, source_columns: Mapping[str, ColumnSet]
    ) -> tuple[Columns, list[str]] | None:
        """Return a determinant violating third normal form and the columns to split off, if any.

        ``source_columns`` maps each column of a table to the original columns it represents.
        Constant columns depend on nothing and are not split off.
        """
        names = frozenset(source_columns)
        agree_sets = {
            frozenset(name for name in names if source_columns[name] <= agree_set)
            for agree_set in self.agreements
        } - {names}
        constant_columns = names.intersection(*agree_sets)
        prime_attributes = frozenset().union(
            *find_minimal_uncovered_sets(agree_sets, names)
        )
        determinants = {
            determinant
            for dependent in names - prime_attributes - constant_columns
            for determinant in _find_minimal_determinants(dependent, names, agree_sets)
            if any(determinant <= agree_set for agree_set in agree_sets)
        }
        for determinant in _sort_column_sets(determinants, list(source_columns)):
            closure = names.intersection(
                *(a for a in agree_sets if a.issuperset(determinant))
            )
            return determinant, [
                name for name in source_columns if name in closure - constant_columns
            ]
        return None


def discover_structure(df: DataFrame) -> Structure:
    """Profile a stored, deduplicated table. Only statistics per column set are collected."""
    profile = _profile(df)
    list_columns = tuple(
        name for name in df.columns if name in profile and profile[name].is_list
    )
    columns = tuple(name for name in df.columns if name not in list_columns)
    if not columns:
        return Structure(list_columns, columns, (), {}, ())
    groups = ColumnGroups(df.select(*quote_identifiers(columns)))
    agree_sets, (dependencies, approx_keys) = run_concurrently(
        df.sparkSession,
        [partial(_find_agree_sets, groups), partial(_find_dependencies, groups)],
    )
    return Structure(list_columns, columns, agree_sets, dependencies, approx_keys)


def _profile(df: DataFrame) -> dict[str, Row]:
    """Return a row with an ``is_list`` flag for each column that has values."""
    items_df = unpivot_columns(repartition_small_input(df)).select(
        "column_name",
        F.xxhash64("cell").alias("cell"),
        F.posexplode(split_items("cell")).alias("index", "item"),
    )
    distinct_cells, distinct_items = (
        F.hll_sketch_estimate(F.hll_sketch_agg(hashed, SKETCH_PRECISION))
        for hashed in (F.col("cell"), F.xxhash64("item"))
    )
    list_share = F.expr("count_if(index = 1) / count_if(index = 0)")
    is_list = (list_share >= MIN_LIST_SHARE) & (distinct_items < distinct_cells)
    profile_df = items_df.groupBy("column_name").agg(is_list.alias("is_list"))
    return {row.column_name: row for row in profile_df.collect()}


def _sort_column_sets(
    column_sets: Collection[ColumnSet], order: Sequence[str]
) -> list[Columns]:
    index_lists = sorted(
        (sorted(map(order.index, cols)) for cols in column_sets),
        key=lambda p: (len(p), p),
    )
    return [tuple(order[i] for i in indices) for indices in index_lists]


def _find_minimal_determinants(
    dependent: str, columns: ColumnSet, agree_sets: Collection[ColumnSet]
) -> set[ColumnSet]:
    """Return the minimal non-trivial determinants of ``dependent`` that no agree set refutes."""
    counterexamples = [
        agree_set for agree_set in agree_sets if dependent not in agree_set
    ]
    return find_minimal_uncovered_sets(counterexamples, columns - {dependent})


def _find_agree_sets(groups: ColumnGroups) -> set[ColumnSet]:
    """Find enough agree sets to refute every invalid key and dependency.

    Rows that violate one candidate also refute all others within their agree set. Each round tests
    only the minimal candidates not yet refuted, until all of them hold.
    """
    columns = frozenset(groups.columns)
    agree_sets: set[ColumnSet] = set()
    tested: set[ColumnSet] = set()
    untested = {frozenset(), columns, *(frozenset([name]) for name in columns)}
    while untested:
        agree_sets.update(groups.agreements(sorted(untested, key=sorted)))
        tested |= untested
        keys = [
            cols
            for cols in tested
            if not any(cols <= agree_set for agree_set in agree_sets)
        ]
        candidates = find_minimal_uncovered_sets(agree_sets, columns).union(
            *(_find_minimal_determinants(name, columns, agree_sets) for name in columns)
        )
        untested = {
            cols for cols in candidates - tested if not any(key <= cols for key in keys)
        }
    return agree_sets


def _find_dependencies(
    groups: ColumnGroups,
) -> tuple[dict[Columns, set[str]], list[Columns]]:
    """Find the minimal exact and approximate dependencies, and the shortest approximate keys.

    The level-wise search runs until no candidates remain. It prunes supersets of an approximate
    key. A superset of a determinant is pruned if it contains one of its dependents, and is never
    retested for them. Sketches rule out candidates that are far from holding; every result is
    verified by an exact count.
    """
    columns = groups.columns
    row_count = groups.row_count
    dependencies: dict[Columns, set[str]] = defaultdict(set)
    approx_keys: list[Columns] = []
    non_mode_counts: dict[str, int] = {}
    pruner = _CandidatePruner(groups, non_mode_counts)
    level: list[Columns] = [()]

    def get_dependents(cols: Columns) -> set[str]:
        return set().union(
            *(names for lhs, names in dependencies.items() if set(lhs) <= set(cols))
        )

    while level and row_count:
        candidates = [
            (lhs, rhs)
            for lhs in level
            for rhs in columns
            if rhs not in {*lhs, *get_dependents(lhs)}
        ]
        duplicates_by_key: dict[Columns, int] = {}
        definite_keys: set[Columns] = set()
        if non_mode_counts and row_count >= _MIN_ROWS_TO_SKETCH:
            candidates, definite_keys = pruner.sift(
                candidates, count_keys=not approx_keys
            )
        for (lhs, rhs), fit in zip(candidates, groups.fits(candidates)):
            expected_violations = (
                fit.repeats
                * non_mode_counts.setdefault(rhs, fit.rows_to_fix)
                / row_count
            )
            if fit.repeats <= TOLERANCE * row_count:
                duplicates_by_key[lhs] = fit.repeats
            elif (
                fit.rows_to_fix == 0
                and not lhs
                or fit.rows_to_fix + 1 < TOLERANCE * expected_violations
            ):
                dependencies[lhs].add(rhs)
        approx_keys = approx_keys or sorted(
            duplicates_by_key, key=duplicates_by_key.get
        )
        non_keys = set(level) - definite_keys - duplicates_by_key.keys()
        level = [
            superset
            for lhs in level
            for name in columns[columns.index(lhs[-1]) + 1 if lhs else 0 :]
            if non_keys.issuperset(combinations(superset := (*lhs, name), len(lhs)))
            and get_dependents(superset).isdisjoint(superset)
        ]
    dependencies.pop((), None)
    return dict(dependencies), approx_keys


class _CandidatePruner:
    """Uses bounds on column sets' duplicate counts to select candidates that need an exact count.

    ``non_mode_counts`` maps each column to the number of rows without its most common value.
    """

    def __init__(
        self, groups: ColumnGroups, non_mode_counts: Mapping[str, int]
    ) -> None:
        self._groups = groups
        self._unexplained = non_mode_counts
        self._sketched: dict[ColumnSet, Bounds] = {}

    def sift(
        self, candidates: Sequence[Candidate], count_keys: bool
    ) -> tuple[list[Candidate], set[Columns]]:
        """Return the candidates to count and the determinants that are definitely approximate keys.

        At least one candidate is retained for each determinant whose key status is uncertain and,
        with ``count_keys``, for each definite approximate key as well.
        """
        max_duplicates = TOLERANCE * self._groups.row_count
        rhs_by_lhs = dict(candidates)
        self._sketch(rhs_by_lhs)
        definite_keys = {
            lhs for lhs in rhs_by_lhs if self._repeats(lhs).most <= max_duplicates
        }
        remaining = [
            candidate for candidate in candidates if candidate[0] not in definite_keys
        ]
        remaining = [candidate for candidate in remaining if self._may_hold(*candidate)]
        self._sketch([(*lhs, rhs) for lhs, rhs in remaining])
        remaining = [candidate for candidate in remaining if self._may_hold(*candidate)]
        refinements = [
            ((*lhs, other), rhs)
            for lhs, rhs in remaining
            for other in self._groups.columns
        ]
        self._sketch([cols for lhs, rhs in refinements for cols in (lhs, (*lhs, rhs))])
        selected = {
            candidate for candidate in remaining if self._may_hold(*candidate)
        } | {
            (lhs, rhs)
            for lhs, rhs in rhs_by_lhs.items()
            if self._repeats(lhs).least <= max_duplicates
            and (count_keys or lhs not in definite_keys)
        }
        return [
            candidate for candidate in candidates if candidate in selected
        ], definite_keys

    def _may_hold(self, lhs: Columns, rhs: str) -> bool:
        """Return whether the bounds allow the dependency ``lhs -> rhs`` to hold within tolerance.

        Each duplicate eliminated by adding ``rhs`` is a violating row. The same applies to any
        superset of ``lhs``, since its groups are nested within those of ``lhs``.
        """
        max_violation_rate = TOLERANCE * self._unexplained[rhs] / self._groups.row_count
        max_violations = max_violation_rate * self._repeats(lhs).most
        supersets = [lhs, *((*lhs, other) for other in self._groups.columns)]
        return all(
            self._repeats(cols).least - self._repeats((*cols, rhs)).most
            < max_violations
            for cols in supersets
            if frozenset(cols) in self._sketched
        )

    def _repeats(self, columns: Columns) -> Bounds:
        """Return duplicate count bounds. Without a sketch, subsets provide the upper bound."""
        if (column_set := frozenset(columns)) in self._sketched:
            return self._sketched[column_set]
        upper_bounds = (
            bounds.most
            for subset, bounds in self._sketched.items()
            if subset < column_set
        )
        return Bounds(0, min(upper_bounds, default=self._groups.row_count))

    def _sketch(self, column_sets: Collection[Columns]) -> None:
        uncached = sorted(
            set(map(frozenset, column_sets)) - self._sketched.keys(), key=sorted
        )
        self._sketched.update(zip(uncached, self._groups.repeat_bounds(uncached)))
