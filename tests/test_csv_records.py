"""Test both CSV record readers against a character-by-character reference parser."""

import os

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablewright import CsvFormatError
from tablewright.sources.csv_import import import_inbox, read_csv
from tablewright.sources.csv_records import read_records, split_records
from tablewright.sources.inbox import read_inbox
from tests.support import (
    FEW_LARGE_EXAMPLES,
    to_multiset,
    make_inbox,
    settings,
    write_text_file,
)

# Synthetic CSV fragments; many combinations are intentionally malformed.
CSV_FRAGMENTS = [
    "a",
    "é😀",
    " ",
    "\\",
    ",",
    ",",
    "\n",
    "\r\n",
    "\r",
    '"',
    '""',
    ',"x,\r\n""y""",',
    '\n"\n\n"\n',
]
CONTENTS = st.lists(
    st.lists(st.sampled_from(CSV_FRAGMENTS), max_size=20).map("".join), min_size=60
)


def parse_reference(content):
    """Return a ``(text, fields)`` tuple for each record.

    A malformed record consumes the rest of the file and has ``None`` for its fields.
    """
    records = []
    fields = []
    value = ""
    state = "start"
    start = 0
    pos = 0
    while pos <= len(content):
        char = "\r\n" if content.startswith("\r\n", pos) else content[pos : pos + 1]
        if state == "quoted" and char:
            state, value = (
                ("closed", value) if char == '"' else ("quoted", value + char)
            )
        elif state != "quoted" and char in (",", "\n", "\r\n", ""):
            fields.append(None if state == "start" else value)
            state, value = "start", ""
            if char != ",":
                if pos > start:
                    records.append((content[start:pos], fields))
                fields, start = [], pos + len(char)
        elif char == '"' and state in ("start", "closed"):
            state, value = "quoted", value + ('"' if state == "closed" else "")
        elif char != '"' and state in ("start", "plain"):
            state, value = "plain", value + char
        else:
            return [*records, (content[start:], None)]
        pos += len(char) or 1
    return records


@FEW_LARGE_EXAMPLES
@given(contents=CONTENTS)
def test_split_records_matches_reference_parser(spark, contents):
    expected = [
        (file_id, record_no, *record)
        for file_id, content in enumerate(contents, start=1)
        for record_no, record in enumerate(parse_reference(content))
    ]
    assert to_multiset(split_records(make_inbox(spark, contents))) == to_multiset(
        expected
    )


@FEW_LARGE_EXAMPLES
@given(contents=CONTENTS)
def test_read_records_matches_reference_parser_across_splits(
    spark, tmp_path_factory, contents
):
    input_dir = tmp_path_factory.mktemp("files")
    contents = [content for content in contents if parse_reference(content)] + [
        "\r",
        "a\n\r",
    ]
    for index, content in enumerate(contents):
        write_text_file(
            input_dir, str(index), "\N{BYTE ORDER MARK}" * (index % 2) + content
        )
    # With no open cost, Spark computes a split size of 0 when there are fewer bytes than cores.
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": "24",
        "spark.sql.files.openCostInBytes": "1",
    }
    with settings(spark, small_split_conf | {"spark.sql.files.maxPartitionNum": "8"}):
        records_df = read_records(spark, str(input_dir))
    actual = [[] for _ in contents]
    for record in records_df.orderBy("record_no").collect():
        file_records = actual[int(record.file_id.rpartition("/")[2])]
        assert (record.record_no == 0) == (not file_records)
        if None not in file_records:
            file_records.append(record.fields)
    assert actual == [
        [fields for _, fields in parse_reference(text)] for text in contents
    ]


def test_large_inbox_file_is_parsed_across_partitions(spark):
    files_df = make_inbox(spark, ["n\n" + "1\n" * 20_000, "n\n2\n"])
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        partition_counts = (
            split_records(files_df).groupBy(F.spark_partition_id()).count().collect()
        )
    assert sum(row["count"] for row in partition_counts) == 20_003
    assert max(row["count"] for row in partition_counts) < 8_000


def test_read_inbox_loads_directory(spark, tmp_path):
    path = write_text_file(tmp_path / "shop", "a+b 1%.csv", 'x;y\r\n1;"\r\n"')
    files_df = read_inbox(spark, str(tmp_path), ";")
    assert files_df.first().file_path == f"file:{path}"
    assert to_multiset(split_records(files_df).select("fields")) == to_multiset(
        [(["x", "y"],), (["1", "\r\n"],)]
    )


@pytest.mark.parametrize("split_size", ["300k", "128m"])
def test_read_csv_preserves_large_multiline_field_and_trailing_cr(
    spark, tmp_path, split_size
):
    field = "x\n" * 1_000_005
    path = write_text_file(tmp_path, "in.csv", f'a,b\r\n0,"{field}"\r\n1,z\r')
    with settings(spark, {"spark.sql.files.maxPartitionBytes": split_size}):
        assert to_multiset(read_csv(spark, path)) == to_multiset(
            [("0", field), ("1", "z\r")]
        )


def test_inbox_is_scanned_once_and_single_line_records_are_not_shuffled(
    spark, small_dir, tmp_path, capsys
):
    split_records(spark.read.parquet(f"{small_dir}/csv_files.parquet")).explain()
    assert capsys.readouterr().out.count("FileScan") == 1
    read_records(spark, write_text_file(tmp_path, "in.csv", 'a\n"1"\n')).explain()
    assert "hashpartitioning" not in capsys.readouterr().out


def test_multiline_records_reuse_shuffle_exchange(spark, tmp_path, capsys):
    records_df = read_records(spark, write_text_file(tmp_path, "in.csv", 'a\n"1\n2"\n'))
    assert len(records_df.collect()) == 2
    records_df.explain()
    assert "ReusedExchange" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("name", "content", "complaint"),
    [
        ("_b.csv", "a\n2\n", "would skip"),
        *(
            ("e.csv", content, "is empty")
            for content in ("", "\n", "\N{BYTE ORDER MARK}")
        ),
    ],
)
def test_read_csv_rejects_hidden_or_empty_files(
    spark, tmp_path, name, content, complaint
):
    write_text_file(tmp_path, "a.csv", "a\n1\n")
    write_text_file(tmp_path / "more", "_SUCCESS", "")
    assert read_csv(spark, str(tmp_path)).count() == 1
    write_text_file(tmp_path / "more", name, content)
    with pytest.raises(CsvFormatError, match=complaint):
        read_csv(spark, str(tmp_path))


def test_import_inbox_reports_empty_hidden_and_old_files(spark, warehouse, tmp_path):
    files = {"a.csv": "a\n1\n", "_b c.csv": "a\n2\n", "e.csv": "", "_SUCCESS": ""}
    for name, content in files.items():
        os.utime(write_text_file(tmp_path / "in", name, content), (1e9, 1e9))
    outcomes_df = import_inbox(warehouse, read_inbox(spark, str(tmp_path / "in")))
    expected = [("a", None), ("_b_c", "unreadable"), ("e", "no_header")]
    assert to_multiset(
        outcomes_df.select("target_table", "refused_for")
    ) == to_multiset(expected)
