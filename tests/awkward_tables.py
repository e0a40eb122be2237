"""A small dataset covering every table, with edge-case values that break naive loaders.

All rows are synthetic, and the malformed CSV and JSON is intentional.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq

from tablewright.plans.model import ALL_TABLES, CUSTOMER_LIST, MOVIE_FILE, RENTALS
from tests.support import make_arrow_table

MAX_LONG = str(2**63 - 1)
LONG_OVERFLOW = str(2**63)

# This local time does not exist in Europe/Berlin because of the DST transition.
DST_GAP_TIMESTAMP = datetime(2025, 3, 30, 2, 30)

_CUSTOMERS_HEADER = ",".join(CUSTOMER_LIST.columns)
_RENTALS_HEADER = ",".join(RENTALS.columns)
_MOVIES_HEADER = ",".join(MOVIE_FILE.columns)
_LONG_FIELD = '"' + '""x\r\n' * 20_000 + '"'


def make_customer(
    key, name="Ann", gender="F", segment="Home", place=("Nord", "Aby", "Lake"), age="30"
):
    return (key, name, gender, segment, *place, age)


def make_movie(
    key,
    title="Kite",
    year="1990",
    rating="G",
    genre="Drama",
    director="A. Vale",
    **overrides,
):
    fields = {
        "runtime": "9 min",
        "released": "1990-1-2",
        "plot": "a kite flies",
        **overrides,
    }
    fields |= {"movie_id": key, "title": title, "year": year, "rating": rating}
    fields |= {"genre": genre, "director": director}
    return tuple(fields.get(column) for column in MOVIE_FILE.columns)


def make_row_image(*args, **kwargs) -> str:
    fields = dict(zip(CUSTOMER_LIST.columns, make_customer(*args, **kwargs)))
    return json.dumps(fields, sort_keys=True)


_FILES = [
    (
        "a.csv",
        "customers",
        None,
        ",",
        f'{_CUSTOMERS_HEADER}\n1,Al,M,,,,,9\n40,"","x\ny",\\, ,,,\n',
    ),
    (
        "b/a.txt",
        "customers",
        None,
        ",",
        f"\r\n\n{_CUSTOMERS_HEADER}\r\n\r\n1,Bo,,,,,,\r\n017,C\rr,,,,,,",
    ),
    (
        "c\\a",
        "customers",
        None,
        ",",
        f"{_CUSTOMERS_HEADER}\n,NoKey,,,,,,\n,NoKey,,,,,,\n41,,,,,,,\n",
    ),
    ("A.csv", "customers", None, ",", f"{_CUSTOMERS_HEADER}\n7,x,,,,,,\n7,y,,,,,,\n"),
    (
        "a.csv",
        "customers",
        None,
        ",",
        'short header\n42,"é😀 ""q""",,,,,,\n +42 ,,,,,,,\n',
    ),
    (
        "a.csv",
        "customers",
        None,
        ",",
        f'{_CUSTOMERS_HEADER}\n43,"cut,,,,,,\n44,,,,,,,\n',
    ),
    (
        "a.csv",
        "customers",
        None,
        ",",
        f'{_CUSTOMERS_HEADER}\n1,2\n45,5" x,,,,,,\n46,6" y,,,,,,\n',
    ),
    ("9 é😀.v2.csv", "customers", None, "|", ' Age |Customer ID|a.`b`\n3|50|"p|q"\n'),
    ("dir/", "customers", None, "\t", 'customer_id\tcity\n\t\n \t""\n'),
    ("a.csv", "customers", "", ",", "a\n1\n"),
    ("a.csv", "customers", "Two Words", "^", 'customer id^customer_id\n1^"2^"\n'),
    ("d.csv", "customers", None, ",", 'a,A,,""\n1,2,3,4,5\n'),
    ("e.csv", "customers", None, "::", f"{_CUSTOMERS_HEADER}\n1,Cy,,,,,,\n"),
    ("f.csv", "customers", None, "", ""),
    ("g.csv", "customers", None, ",", "\n\r\n"),
    (".csv", "customers", None, ",", '"a"b,c\n1,2\n'),
    ("h.csv", "customers", None, "\\", 'a\\b\n"x\\"\\y\n'),
    ("i.csv", "customers", None, "😀", 'a😀b\n"x😀"😀y\n1😀2'),
    ("j.csv", "customers", None, "d", 'adb\n"d"d1\n'),
    ("k.csv", "Customers", None, "]", 'a]b\n"]"]\n'),
    ("l.csv", "rentals", None, ",", _RENTALS_HEADER),
    (
        "r.csv",
        "rentals",
        None,
        ",",
        f"{_RENTALS_HEADER}\n 01 ,+1,,2024-2-29 ,\n900,,2,1500-01-01,\n",
    ),
    (
        "r.csv",
        "rentals",
        None,
        ",",
        f"{_RENTALS_HEADER}\n1,2,2,2024-03-01,2024-03-02\n",
    ),
    (
        "r.csv",
        "rentals",
        None,
        ",",
        f"{_RENTALS_HEADER}\n901,1,1,2024-01-01,\n0901,1,1,2024-01-01,\n",
    ),
    ("r.csv", "rentals", None, ",", f"{_RENTALS_HEADER}\n902,1,1,2023-02-29,\n"),
    ("r.csv", "rentals", None, ",", f'{_RENTALS_HEADER}\n903,1,1,2024-01-01,""\n'),
    (
        "r.csv",
        "rentals",
        None,
        ",",
        f"{_RENTALS_HEADER}\n904,77,1,2024-01-01,\n905,1,1,2024-01-01,\n",
    ),
    ("r.csv", "rentals", None, ",", f'{_RENTALS_HEADER}\n"906\n",1,1,2024-01-01,\n'),
    (
        "r.csv",
        "rentals",
        None,
        ",",
        "movie_id,customer_id,rental_id,rental_date,return_date\n",
    ),
    (
        "m.csv",
        "movies",
        None,
        ",",
        f"{_MOVIES_HEADER}\n{',' * 16}\n1,{_LONG_FIELD}{',' * 15}\n",
    ),
]

_CHANGES = [
    ("UPDATE", make_customer("60")),
    ("INSERT", make_customer("60", "New")),
    ("INSERT", make_customer("60", "Again")),
    ("DELETE", ("60", *[None] * 7)),
    ("DELETE", ("60", *[None] * 7)),
    ("UPDATE", make_customer("60", "Ghost")),
    ("UPSERT", make_customer("60", None, age=None)),
    ("UPSERT", make_customer("1", None)),
    ("UPSERT", make_customer("17")),
    ("DELETE", make_customer("017")),
    ("insert", make_customer("61")),
    (None, make_customer("62")),
    ("INSERT", make_customer(None)),
    ("INSERT", make_customer(None)),
    ("INSERT", make_customer("")),
    ("UPSERT", make_customer(LONG_OVERFLOW, "Big")),
    *[
        (
            ("UPDATE", "DELETE", "UPDATE", "INSERT", "UPDATE")[step % 5],
            make_customer("5", f"v{step}"),
        )
        for step in range(30)
    ],
]

_AUDIT_ENTRIES = [
    (1, "INSERT", None, make_row_image("1", "Old")),
    (1, "UPDATE", make_row_image("1", "Old"), f" {make_row_image('1')}\n"),
    (1, "UPDATE", make_row_image("1"), make_row_image("1")),
    (70, "UPDATE", make_row_image("70"), make_row_image("71")),
    (71, "UPDATE", make_row_image("71", "é😀"), make_row_image("70")),
    (70, None, make_row_image("70"), make_row_image("72")),
    (72, "DELETE", make_row_image("72"), None),
    (73, "DELETE", make_row_image("x-73"), "null"),
    (74, "DELETE", make_row_image("74"), make_row_image("74")),
    (17, "DELETE", make_row_image("17"), None),
    (75, "INSERT", "[]", '{"customer_id":"75","other":[1]}'),
    (75, "INSERT", "", '{"customer_id":"75","age":""}'),
    (76, "UPDATE", f"[{make_row_image('76')}]", make_row_image("76") + " trailing"),
    (77, "UPDATE", "{'customer_id':'77'}", '{"customer_id":"77"'),
    (78, "UPDATE", "{}", make_row_image(None)),
    *[
        (
            5,
            "UPDATE",
            make_row_image("5", f"v{step // 3}"),
            None if step % 7 == 0 else make_row_image("5", f"v{step // 2}"),
        )
        for step in range(30)
    ],
]

_DAY = date(2024, 1, 31)

ROWS_BY_TABLE: dict[str, list[Sequence]] = {
    "csv_files": [
        (
            2**33 + n,
            path,
            feed,
            datetime(2026, 1, 1 + n * 7 % 5),
            name,
            delimiter,
            n % 3 == 0,
            text,
        )
        for n, (path, feed, name, delimiter, text) in enumerate(_FILES)
    ],
    "customer_master": [
        make_customer("1"),
        make_customer("5", 'Q "x", y;\r\nz\\', "", " N/A ", age=" -3 "),
        make_customer("17"),
        make_customer("017", "é😀", "M   ", "\tHome ", age="17\n"),
        make_customer(" 17 ", "n" * 100 + "  ", age="+017"),
        make_customer("+18", "n" * 101, segment=None, place=("Nord", "Aby", "Hill")),
        make_customer("-019", gender="MF", place=(None, None, None), age="2147483648"),
        make_customer(MAX_LONG, "", place=("Sud", "Aby", "Lake"), age="1.0"),
        make_customer(str(2**64), None, age="3"),
        make_customer("", "ends in CR", age="4\r"),
        make_customer("١٢", "other digits"),
        make_customer(None),
        make_customer(None),
        (None,) * 8,
    ],
    "customer_changes": [
        (2**40 + 3 * n, DST_GAP_TIMESTAMP.replace(hour=n * 5 % 4), operation, *row)
        for n, (operation, row) in [
            *enumerate(_CHANGES),
            *list(enumerate(_CHANGES))[::4],
        ]
    ],
    "customer_audit_log": [
        (
            2**33 + 2 * n,
            *entry,
            None if n % 9 == 8 else datetime(2024 + n % 2, 1 + n // 16, 1),
        )
        for n, entry in enumerate(_AUDIT_ENTRIES)
    ],
    "movies_raw": [
        make_movie(
            "1",
            genre="Drama, ,N/A,Drama,\tSilent",
            language="N/A, Ur,Ur",
            country="Nord,Sud",
        ),
        make_movie("01", year=None, genre="", director="B. Orr", country="Sud"),
        make_movie(" +1 ", None, genre="Hidden", director=" C. Moss"),
        make_movie(
            "2", "Two", rating="G" + " " * 60, director="A. Vale, C. Moss,n/a,N/A,"
        ),
        make_movie("2", "Two", rating="G" + " " * 70, genre=None, director="N/A"),
        make_movie("3", "\uffff", genre="😀,\uffff," + "g" * 256, director="a, b"),
        make_movie("3", "😀", released=" 0001-1-1 ", director=None),
        make_movie("4", "Bad", year="1990.0", released="1990"),
        make_movie("10", "Bad", year="2147483648", released="0000-01-01"),
        make_movie(
            "11", "Long", rating="r" * 51, runtime=" " * 40 + "x", released="1900-02-29"
        ),
        make_movie("12", None, year="junk", genre="Orphan"),
        make_movie(
            "15", "", rating=None, plot='tab\t"quote"\\\r\n' * 3_000, type="cr\r"
        ),
        make_movie(
            "15", "", rating=None, plot='tab\t"quote"\\\r\n' * 3_000, type="cr\r"
        ),
        make_movie("-5", "Minus", genre="N/A"),
        make_movie(LONG_OVERFLOW, released="1990-01-02\n"),
        make_movie("x", year=""),
        make_movie(None),
        (None,) * 17,
    ],
    "movies": [
        (1, ' Kite, "the"\r\n', 1891, "G", "3 min", date(1891, 3, 2)),
        (2, "", None, None, None, None),
        (4, None, 1990, "WITHDRAWN", "1 min", date(999, 1, 1)),
        (5, "No genre", 1990, "G", None, None),
        (6, "No director", 1990, "G", None, None),
    ],
    "genres": [
        (1, "Drama"),
        (2, ""),
        (3, "N/A"),
        (9, "Drama"),
        (5, "😀"),
        (6, "\uffff"),
    ],
    "directors": [
        (1, "A. Vale"),
        (2, "A. Vale"),
        (3, "a. vale"),
        (4, "A. Vaale"),
        (5, "A. V😀le"),
        (6, "a, b"),
        (7, ""),
        (8, "x"),
        (9, "N/A"),
        (2**40, "A. Vael"),
    ],
    "movie_genres": [
        (1, 1),
        (1, 9),
        (1, 5),
        (1, 6),
        (2, 2),
        (4, 3),
        (4, 1),
        (5, 77),
        (6, 1),
        (88, 3),
    ],
    "movie_directors": [
        (1, 1),
        (1, 2),
        (1, 3),
        (2, 7),
        (4, 1),
        (5, 1),
        (6, 77),
        (88, 1),
    ],
    "rental_customers": [
        (1, "Ann", "F", 30, "01-2", " A@example.com"),
        (2, "Ann", "F  ", 30, "(012)", None),
        (3, None, "", None, "N/A", "a@EXAMPLE.com "),
        (4, "", "MF", None, "", "N/A"),
        (5, "", None, None, "9" * 21, "N/A"),
        (6, "Idle", None, None, None, None),
        *[
            (20 + n, "Chain", "M", n, str(100 + n // 2), f"{(n + 1) // 2}@example.com")
            for n in range(20)
        ],
    ],
    "rentals": [
        (n + 1, *row)
        for n, row in enumerate(
            [
                *[(1 + n % 2, 1, _DAY, date(2024, 2, 1 + n // 4)) for n in range(14)],
                (3, 2, None, None),
                (3, 2, None, None),
                (4, 2, _DAY, date(2024, 1, 1)),
                (5, 2, _DAY, _DAY),
                (1, 2, date(2025, 7, 1), date(2030, 1, 1)),
                (1, 5, _DAY, None),
                (2, 6, _DAY, None),
                (None, None, _DAY, None),
                (77, 1, _DAY, None),
                (1, None, _DAY, None),
                (1, 88, _DAY, None),
                (1, 15, date(2024, 2, 29), None),
            ]
        )
    ],
}


def write(folder: Path, rows_by_table: Mapping[str, list[Sequence]]) -> str:
    """Write every table to ``folder`` as Parquet. Tables not in ``rows_by_table`` are empty."""
    for spec in ALL_TABLES:
        table = make_arrow_table(spec.schema, rows_by_table.get(spec.name, []))
        pq.write_table(table, folder / f"{spec.name}.parquet")
    return str(folder)
