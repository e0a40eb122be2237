"""End-to-end catalog and report tests on a small synthetic movie file with hand-computed results."""

from datetime import date

import pytest

from tablewright import ConstraintError
from tablewright.plans import catalog, report
from tablewright.plans.model import (
    ACCOUNTS,
    CATALOG,
    GENRE,
    MOVIE_FILE,
    MOVIES,
    RENTALS,
)
from tests.awkward_tables import make_movie
from tests.support import to_multiset, make_df, store

MOVIE_ROWS = [
    make_movie("1", "Paper Kite", genre="Fantasy, Drama,Silent", director="A. Vale"),
    make_movie("2", "The Forge", genre="Silent", director="B. Orr"),
    make_movie("3", "Harbour", genre="Travel, Silent", director="B. Orr"),
    make_movie(
        "4", "Wet Paint", genre="Drama, Silent", director="C. Moss", released=None
    ),
    make_movie("5", "Miller's Day", genre="Travel, Silent", director="C. Moss"),
    make_movie("6", "Two Hats", genre="Drama", director="A. Vale, C. Moss"),
]


def load(warehouse, rows, **options):
    with warehouse.publish() as publication:
        catalog.load_catalog(
            publication, make_df(warehouse.spark, MOVIE_FILE.schema, rows), **options
        )


def count_catalog_rows(warehouse):
    return [warehouse.read(spec.name).count() for spec in CATALOG]


def test_report_groups_duplicate_rentals_and_requires_director_link(spark, warehouse):
    customer_movie_ids = [(1, 1), (2, 4), (2, 3), (2, 3), (1, 6)]
    rentals = [
        (n, *ids, date(2024, 5, 1), None) for n, ids in enumerate(customer_movie_ids)
    ]
    customers = [(1, "Ada", None, 30, None, None), (2, "Bo", None, 41, None, None)]
    store(
        warehouse,
        rentals=make_df(spark, RENTALS.schema, rentals),
        rental_customers=make_df(spark, ACCOUNTS.schema, customers),
    )

    def collect_report():
        report_df = report.build_report(warehouse.snapshot())
        return to_multiset(
            report_df.select(
                "movie_title", "director_name", "customer_name", "genre_names"
            )
        )

    load(warehouse, MOVIE_ROWS, strict=True)
    expected = [
        ("Paper Kite", "A. Vale", "Ada", "Drama, Fantasy, Silent"),
        ("Wet Paint", "C. Moss", "Bo", "Drama, Silent"),
        ("Harbour", "B. Orr", "Bo", "Silent, Silent, Travel, Travel"),
    ]
    assert count_catalog_rows(warehouse) == [
        6,
        4,
        3,
        11,
        5,
    ] and collect_report() == to_multiset(expected)

    load(warehouse, MOVIE_ROWS, lists=(GENRE, catalog.ALL_DIRECTORS))
    expected += [("Two Hats", name, "Ada", "Drama") for name in ("A. Vale", "C. Moss")]
    assert count_catalog_rows(warehouse) == [
        6,
        4,
        3,
        11,
        7,
    ] and collect_report() == to_multiset(expected)


def test_incremental_load_preserves_existing_rows_and_ids(warehouse):
    load(warehouse, [make_movie("1", "B", genre="Drama")])
    load(warehouse, [make_movie("1", "A", genre="Comedy,Drama")])
    assert to_multiset(warehouse.read("movies").select("title")) == to_multiset(
        [("B",)]
    )
    assert to_multiset(warehouse.read("genres")) == to_multiset(
        [(1, "Drama"), (2, "Comedy")]
    )
    assert to_multiset(warehouse.read("movie_genres")) == to_multiset([(1, 1), (1, 2)])


def test_new_dimension_row_does_not_reuse_orphaned_foreign_key(spark, warehouse):
    store(
        warehouse,
        genres=make_df(spark, GENRE.dimension.schema, [(1, "Drama")]),
        movie_genres=make_df(spark, GENRE.links.schema, [(9, 2)]),
    )
    load(warehouse, [make_movie("1", genre="Comedy")])
    assert to_multiset(warehouse.read("genres")) == to_multiset(
        [(1, "Drama"), (3, "Comedy")]
    )


def test_invalid_rows_and_their_links_are_quarantined(warehouse):
    load(
        warehouse,
        [make_movie("1", year="2001x"), make_movie("2", None), make_movie("3")],
    )
    quarantined = warehouse.read("movies_quarantine").select(
        "movie_id", "year", "refused_for"
    )
    assert to_multiset(quarantined) == to_multiset([("1", "2001x", "bad_value")])
    orphans = warehouse.read("movie_genres_quarantine").select("movie_id", "name")
    assert to_multiset(orphans) == to_multiset([(1, "Drama"), (2, "Drama")])
    assert count_catalog_rows(warehouse) == [1, 1, 1, 1, 1]


@pytest.mark.parametrize(
    ("row", "complaint"),
    [
        (make_movie("1", released="1999"), "bad_value"),
        (make_movie("1", None), "no_parent"),
        (make_movie("1", genre="g" * 256), "too long"),
    ],
)
def test_failed_strict_load_publishes_no_tables(warehouse, row, complaint):
    with pytest.raises(ConstraintError, match=complaint):
        load(warehouse, [make_movie("2"), row], strict=True)
    assert warehouse.version() == 0


def test_upsert_rejects_conflicting_rows_with_the_same_id(spark, warehouse):
    store(warehouse, movies=make_df(spark, MOVIES.schema, [(1, "Old", *[None] * 4)]))
    raw_df = make_df(
        spark,
        MOVIE_FILE.schema,
        [
            make_movie("1", "A"),
            make_movie("01", "B"),
            make_movie("2"),
            make_movie("+2"),
        ],
    )
    with pytest.raises(
        ConstraintError, match="repeated_key"
    ), warehouse.publish() as publication:
        catalog.upsert_movies(publication, raw_df, strict=True)
    with warehouse.publish() as publication:
        assert to_multiset(catalog.upsert_movies(publication, raw_df)) == to_multiset(
            [(2, "inserted")]
        )
    titles = warehouse.read("movies").select("movie_id", "title")
    assert to_multiset(titles) == to_multiset([(1, "Old"), (2, "Kite")])
    assert to_multiset(
        warehouse.read("movies_quarantine").select("title")
    ) == to_multiset([("A",), ("B",)])
