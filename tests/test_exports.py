"""Tests for CSV export ingestion. All lines, including malformed ones, are synthetic."""

import csv
import gzip
from datetime import datetime
from unittest.mock import patch

import pytest

from holdfast.functions.csv_text import MISSING_TOKENS
from holdfast.sources import exports
from holdfast.sources.datasets import read_csv, write_csv
from holdfast.sources.tables import DATA_COLUMNS, create_local_table
from holdfast.streaming.ingest import ExportLoader, read_export_stream
from tests.support import large_table_settings, configured

HEADER = "customer_id,date,issuing_date,transaction_amount,plan_type,churn"
VALID_LINE = "C1,2023-01-31,2022-01-01,19.5,Basic,0"


@pytest.fixture
def inbox(tmp_path):
    directory = tmp_path / "inbox"
    directory.mkdir()
    return directory


def write_export_file(directory, filename, *lines, end="\n"):
    (directory / filename).write_bytes("".join(line + end for line in lines).encode())


def test_resolves_columns_by_header_name_per_file(spark, inbox):
    write_export_file(inbox, "a b+c.csv", "\ufeff" + HEADER, VALID_LINE, "", end="\r\n")
    reordered_header = (
        'note,churn,"plan_type",transaction_amount,issuing_date,date,customer_id'
    )
    text = f'{reordered_header}\n"x, y",1.0,"Family, ""Plus""",-.5e1,,2023-02-01T10:00:00, Ç2 \n'
    (inbox / "d.csv.gz").write_bytes(gzip.compress(text.encode()))

    rows = (
        exports.accepted(exports.read_exports(spark, str(inbox)))
        .orderBy("row_id")
        .collect()
    )
    assert [tuple(row) for row in rows] == [
        (
            1,
            "a b+c.csv",
            2,
            "C1",
            datetime(2023, 1, 31),
            datetime(2022, 1, 1),
            19.5,
            "Basic",
            0,
        ),
        (
            3,
            "d.csv.gz",
            2,
            " Ç2 ",
            datetime(2023, 2, 1, 10),
            None,
            -5.0,
            'Family, "Plus"',
            1,
        ),
    ]


def test_missing_tokens_are_null_whether_quoted_or_not(spark, inbox):
    lines = [
        f'C1,{token},"{token}",{token},{token},{token}' for token in MISSING_TOKENS
    ]
    write_export_file(inbox, "a.csv", HEADER, *lines, "C2,na,NONE, NA,Null,-")
    scanned_df = (
        exports.scan_exports(spark, str(inbox)).select(*DATA_COLUMNS).distinct()
    )
    assert sorted(map(tuple, scanned_df.collect())) == [
        ("C1", None, None, None, None, None),
        ("C2", "na", "NONE", " NA", "Null", "-"),
    ]


def test_rejected_lines_keep_raw_text_and_first_failure_reason(spark, inbox):
    reasons = {
        VALID_LINE + ",": "bad_line",
        'C1,2023-01-31,,1,"Basic,0': "bad_line",
        'C1,2023-01-31,,1,Ba"sic,0': "bad_line",
        " ": "bad_line",
        "NA,never,,1,Basic,0": "no_customer",
        HEADER: "bad_date",
        "C1,2023-02-30,,x,Basic,0": "bad_date",
        "C1,,2023-01-01 24:00:00,1,Basic,0": "bad_date",
        'C1,,,"12,50",Basic,yes': "bad_amount",
        "C1,,,1e999,Basic,0": "bad_amount",
        "C1,,,1,Basic,2": "bad_label",
    }
    write_export_file(inbox, "a.csv", HEADER, VALID_LINE, *reasons)
    write_export_file(inbox, "b.csv", HEADER + ",date", VALID_LINE + ",x")
    write_export_file(inbox, "c.csv", "no header at all", "orphan")
    lines_df = exports.read_exports(spark, str(inbox))
    actual = {row.line: row.reason for row in exports.rejected(lines_df).collect()}
    assert actual == {
        **reasons,
        VALID_LINE + ",x": "bad_header",
        "orphan": "bad_header",
    }
    assert exports.accepted(lines_df).count() == 1


def test_supports_custom_date_format(spark, inbox):
    write_export_file(
        inbox, "a.csv", HEADER, "C1,3/12/2023 02:30,12/1/1969,1,Basic,0", VALID_LINE
    )
    lines_df = exports.read_exports(
        spark, str(inbox), exports.Dialect("M/d/yyyy[ HH:mm]")
    )
    [row] = exports.accepted(lines_df).collect()
    assert (row.date, row.issuing_date) == (
        datetime(2023, 3, 12, 2, 30),
        datetime(1969, 12, 1),
    )
    assert [row.reason for row in exports.rejected(lines_df).collect()] == ["bad_date"]


def test_uses_ids_from_leading_row_id_column(spark, inbox):
    write_export_file(
        inbox,
        "a.csv",
        f"row_id,{HEADER}",
        f"70,{VALID_LINE}",
        "-3,cut",
        f"x,{VALID_LINE}",
    )
    lines_df = exports.read_exports(spark, str(inbox))
    assert [row.row_id for row in exports.accepted(lines_df).collect()] == [70]
    rejected = {(row.row_id, row.line) for row in exports.rejected(lines_df).collect()}
    assert rejected == {(-3, "cut"), (None, f"x,{VALID_LINE}")}


def test_supports_row_id_column_in_any_position(spark, inbox):
    write_export_file(
        inbox, "a.csv", f"{HEADER},row_id", f"{VALID_LINE},70", f"{VALID_LINE},x"
    )
    lines_df = exports.read_exports(spark, str(inbox))
    assert [row.row_id for row in exports.accepted(lines_df).collect()] == [70]
    assert [row.reason for row in exports.rejected(lines_df).collect()] == ["bad_line"]


@pytest.mark.parametrize(
    ("name", "value"), [("", ""), ("row_id,", "5,")], ids=["plain", "ids"]
)
def test_reconciliation_covers_every_line_after_header(
    spark, inbox, tmp_path, name, value
):
    write_export_file(
        inbox,
        "a.csv",
        "",
        "",
        name + HEADER,
        value + VALID_LINE,
        name + HEADER,
        "",
        "2,",
    )
    write_export_file(inbox, "blank.csv", "", "")
    loader = ExportLoader(spark, str(tmp_path / "store"))
    loader.catch_up(read_export_stream(spark, str(inbox)))
    assert sorted(row[:4] for row in loader.reconciliation().collect()) == [
        ("a.csv", 4, "accepted", "C1"),
        ("a.csv", 5, "bad_line" if name else "bad_date", None),
        ("a.csv", 6, "empty", None),
        ("a.csv", 7, "bad_line", None),
    ]


def test_materializes_lines_once_without_raw_text_of_valid_rows(spark, inbox):
    write_export_file(inbox, "a.csv", HEADER, *[VALID_LINE] * 9)
    with patch.object(
        exports, "materialize", wraps=exports.materialize
    ) as materialize_spy:
        exports.read_exports(spark, str(inbox))
    [lines_df] = [
        call.args[0]
        for call in materialize_spy.call_args_list
        if call.args[0].count() > 1
    ]
    assert [row.line for row in lines_df.collect()] == [HEADER, *[None] * 9]


@pytest.mark.parametrize(
    "settings", [{}, large_table_settings(4)], ids=["broadcast", "shuffled"]
)
def test_row_ids_follow_line_order_across_partitions(spark, inbox, settings):
    write_export_file(
        inbox, "a.csv", HEADER, *[f"C1,,,{i},Basic,0" for i in range(1, 1501)]
    )
    write_export_file(
        inbox, "b.csv", HEADER, *[f"C1,,,{i},Basic,0" for i in range(1501, 2001)]
    )
    with configured(spark, {**settings, "spark.sql.files.maxPartitionBytes": 2000}):
        rows = exports.accepted(exports.read_exports(spark, str(inbox))).collect()
    actual = sorted((row.row_id, row.transaction_amount) for row in rows)
    assert actual == [(i, i) for i in range(1, 2001)]


def test_incremental_load_ingests_only_new_files(spark, inbox, tmp_path):
    def load():
        loader = ExportLoader(spark, str(tmp_path / "store"))
        report_df = loader.catch_up(read_export_stream(spark, str(inbox)))
        ids = [row.row_id for row in loader.activity.read().collect()]
        assert len(ids) == len(set(ids))
        return sorted(row[:4] for row in report_df.collect())

    assert load() == []
    write_export_file(inbox, "b.csv", HEADER, VALID_LINE, VALID_LINE, "cut")
    assert load() == load() == [("b.csv", 2, 1, 39.0)]
    write_export_file(inbox, "a.csv", HEADER, VALID_LINE)
    assert load() == [("a.csv", 1, 0, 19.5), ("b.csv", 2, 1, 39.0)]


def test_csv_write_overwrites_and_round_trips_exactly(spark, tmp_path):
    schema = "id int, text string, number double"
    rows = [
        (1, ' a,"b" ', 0.1 + 0.2),
        (2, "標準\\", -1e-300),
        (3, None, None),
        (4, 'two\nlines \\"', 1.7976931348623157e308),
        (5, "#", 0.0),
    ]
    path = tmp_path / "dataset"
    write_csv(create_local_table(spark, schema, [(9, "stale", 9.0)]), str(path))
    write_csv(create_local_table(spark, schema, rows).coalesce(1), str(path))
    assert sorted(map(tuple, read_csv(spark, str(path), schema).collect())) == rows

    with next(path.glob("*.csv")).open(newline="", encoding="utf-8") as file:
        header, first_row, _, third_row, *_ = csv.reader(file)
    assert (header, first_row[1], third_row) == (
        ["id", "text", "number"],
        ' a,"b" ',
        ["3", "", ""],
    )
