"""Tests for reading feed files. The malformed lines are synthetic."""

import gzip
import os
from datetime import datetime
from functools import partial

import pytest

from labtally.jobs.ingest import ingest_experiment_files
from labtally.plans.deliveries import audit_feed_files, preview_feed_rejects
from labtally.sources.delimited import read_delimited
from labtally.sources.feeds import EXPERIMENT_FEED, USER_FEED, Dialect, read_feed
from labtally.sources.files import list_hidden_files, read_files, restore_files
from labtally.streaming.intake import stream_ingest_files
from tests.comparison import assert_tables_equal, rows_of
from tests.made_up import (
    START,
    create_df,
    line,
    generate_edge_case_tables,
    write_feeds,
    write_tables,
)

HEADER = line(*EXPERIMENT_FEED.columns)


def test_invalid_files_and_lines_are_rejected_with_reasons(spark, tmp_path):
    accepted_lines = ["1,\t,\t4;5,\t1,250", "2,\t7", "3,\t7,\t4,\t9 min"]
    lines = ["", HEADER, *accepted_lines, "4,\t7,\t4,\t9\t", "\t7"]
    (tmp_path / "good.csv").write_text("\n".join(lines))
    (tmp_path / "commas.csv").write_text("experiment_id,user_id\n1,2")
    (tmp_path / "blank.csv").write_text(" \n")
    (tmp_path / "zero bytes.csv").touch()

    parsed_feed = read_feed(spark, str(tmp_path), EXPERIMENT_FEED, require_id=True)

    assert rows_of(parsed_feed.values) == [
        ("1", "", "4;5", 1250),
        ("2", "7", None, None),
        ("3", "7", "4", None),
    ]
    assert rows_of(parsed_feed.rejects.drop("feed")) == [
        ("blank.csv", None, None, "missing_header"),
        ("commas.csv", 1, "experiment_id,user_id", "wrong_header"),
        ("good.csv", 5, lines[4], "not_an_integer"),
        ("good.csv", 6, lines[5], "extra_fields"),
        ("good.csv", 7, lines[6], "missing_id"),
        ("zero bytes.csv", None, None, "missing_header"),
    ]


def test_file_split_across_partitions_preserves_line_numbers_and_header(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    line_numbers = range(1502, 2000)
    text = "\n".join(
        [
            *[""] * 1500,
            HEADER,
            *(line("e", "u", "c", number) for number in line_numbers),
        ]
    )
    (tmp_path / "large.csv").write_text(text)
    records_df = read_feed(session, str(tmp_path), EXPERIMENT_FEED).records
    assert rows_of(records_df.select("line_no", "experiment_run_time")) == list(
        zip(line_numbers, line_numbers)
    )


def test_records_include_relative_path_and_modification_time(spark, tmp_path):
    folder = tmp_path / "in box"
    encoders_by_file = {"site 1/a+b%20.csv": bytes, "site 2/a.csv.gz": gzip.compress}
    for name, encoder in encoders_by_file.items():
        (folder / name).parent.mkdir(parents=True)
        (folder / name).write_bytes(encoder(f"{HEADER}\n1".encode()))
        os.utime(folder / name, (0, 86_400))
    records_df = read_feed(spark, str(folder), EXPERIMENT_FEED).records
    expected = [(name, datetime(1970, 1, 2)) for name in encoders_by_file]
    assert rows_of(records_df.select("file_name", "delivered_at")) == expected


def test_files_restored_in_chunks_round_trip(spark_as_if_large, tmp_path):
    archive_df = create_df(
        spark_as_if_large,
        "experiment_lines",
        generate_edge_case_tables()["experiment_lines"],
    )
    restore_files(archive_df, str(tmp_path), lines_per_piece=7)
    lines_df = read_files(spark_as_if_large, str(tmp_path)).lines
    assert_tables_equal(lines_df.select(*archive_df.columns), archive_df)


def test_hidden_files_are_rejected_and_marker_files_ignored(spark, tmp_path):
    folder = tmp_path / "in [1]"
    marker_files = [
        "_SUCCESS",
        "site/_SUCCESS",
        "site/_temporary/0/part",
        "site/.gone.csv.crc",
    ]
    hidden_files = ["_march.csv", ".march.csv", "site/_day=1/_b.csv", "_old/c.csv"]
    for name in ["a.csv", "site/_day=1/d.csv", *hidden_files, *marker_files]:
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text(f"{HEADER}\n1")
    actual = [row.file_name for row in list_hidden_files(spark, str(folder)).collect()]
    assert sorted(actual) == [".march.csv", "_march.csv", "_old", "site/_day=1/_b.csv"]

    parsed_feed = read_feed(spark, str(tmp_path), EXPERIMENT_FEED)
    assert rows_of(parsed_feed.accepted_files) == [
        ("in [1]/a.csv",),
        ("in [1]/site/_day=1/d.csv",),
    ]
    assert rows_of(parsed_feed.rejects.select("reason")) == [("hidden_name",)] * 4


def test_long_file_names_and_byte_order_marks_are_handled_consistently(
    spark, warehouse, tmp_path
):
    long_name = "ж" * 125 + "1.csv"
    files = {
        long_name: [HEADER, "\ufeff1", "piece=1 x"],
        "marked.csv": ["\ufeff" + HEADER, "2"],
    }
    lines = [
        (name, n, text, START)
        for name in files
        for n, text in enumerate(files[name], 1)
    ]
    data_dir = write_tables(tmp_path / "data", {"experiment_lines": lines})

    for ingested_df in (
        ingest_experiment_files(spark, data_dir, warehouse),
        stream_ingest_files(spark, data_dir),
    ):
        ids = rows_of(ingested_df.select("file_name", "experiment_id"))
        assert ids == [(long_name, "piece=1 x"), (long_name, "\ufeff1")]
    audit_df = audit_feed_files(spark, data_dir).select("file_name", "header_ok")
    assert rows_of(audit_df) == [("marked.csv", False), (long_name, True)]
    rejects_df = warehouse.table("landed_experiments_rejects").read()
    assert_tables_equal(rejects_df, preview_feed_rejects(spark, data_dir))


@pytest.mark.parametrize(
    "dialect, lines, usually, expected",
    [
        (
            Dialect(quoted=True),
            [
                HEADER,
                '"a ""b""\tc",\t"",\t5" disk,\t"7"',
                '"' + 'x""' * 9000 + '"\t""\t"NA"',
            ],
            1,
            [('a "b"c', "", '5" disk', 7), ('x"' * 9000, None, None, None)],
        ),
        (
            Dialect(by_name=True),
            [
                line("note", *EXPERIMENT_FEED.columns[::-1]),
                line("n", 7, 3, 2, 1),
                "n",
                "\t" * 5,
            ],
            0,
            [(None, None, None, None), ("1", "2", "3", 7)],
        ),
        (
            Dialect(fractional=True),
            [HEADER, line(1, 2, 3, 12.5), line(2, 2, 3, "9 min")],
            2,
            [("1", "2", "3", 12.5), ("2", "2", "3", None)],
        ),
    ],
)
def test_each_dialect_option_is_opt_in(
    spark, tmp_path, dialect, lines, usually, expected
):
    (tmp_path / "export.tsv").write_text("\n".join(lines))
    read = partial(read_feed, spark, str(tmp_path), EXPERIMENT_FEED)
    assert rows_of(read(dialect=dialect).values) == expected
    default_rows = rows_of(read().values)
    assert len(default_rows) == usually and default_rows != expected


def test_matching_by_name_rejects_file_with_missing_column(spark, tmp_path):
    (tmp_path / "short.tsv").write_text(line(*EXPERIMENT_FEED.columns[1:]) + "\n1")
    parsed_feed = read_feed(
        spark, str(tmp_path), EXPERIMENT_FEED, dialect=Dialect(by_name=True)
    )
    assert (
        parsed_feed.records.isEmpty()
        and parsed_feed.rejects.first().reason == "missing_column"
    )


def test_dates_are_parsed_with_first_matching_format(spark, tmp_path):
    dates = ["01/02/2023", "13/02/2023", "2023-03-04", "30/02/2023", "1/2/2023"]
    folder = write_feeds(
        tmp_path, [(n, "", "", text) for n, text in enumerate(dates)]
    ).users

    def read_signup_dates(*formats):
        parsed_feed = read_feed(
            spark, folder, USER_FEED, dialect=Dialect(date_formats=formats)
        )
        return [row[-1] for row in rows_of(parsed_feed.values)]

    assert read_signup_dates() == dates
    assert read_signup_dates("MM/dd/yyyy", "dd/MM/yyyy") == [
        "2023-01-02",
        "2023-02-13",
        *dates[2:],
    ]
    with pytest.raises(ValueError, match="once each"):
        read_signup_dates("d/M/yy")


@pytest.mark.parametrize(
    "last_field, data_type, values",
    [
        ("9", "bigint", (5, 9)),
        ("NA", "double", (5.0, None)),
        ("1,250", "string", ("5", "1250")),
    ],
)
def test_schema_is_inferred_before_values_are_cleaned(
    spark, tmp_path, last_field, data_type, values
):
    records = [line("007", 'Doe, "Jo"', 5), line(8, "", last_field)]
    lines = ["", line("id", "full.name", "size"), *records]
    (tmp_path / "new.csv").write_text("\n".join(lines))
    df = read_delimited(spark, str(tmp_path / "new.csv"))
    assert df.dtypes == [("id", "string"), ("full.name", "string"), ("size", data_type)]
    assert rows_of(df) == [("007", 'Doe "Jo"', values[0]), ("8", "", values[1])]
