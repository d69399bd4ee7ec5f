"""Builders for test tables and files. All names, addresses and corrupt values are synthetic."""

import random
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from labtally.sources.feeds import FEEDS, FeedFolders
from labtally.sources.tables import SCHEMAS

START = datetime(2025, 3, 9)
ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}

EDGE_CASE_IDS = [
    None,
    "",
    "007",
    " 7",
    "+7",
    "-3",
    "x",
    "1.0",
    "7\t",
    "9" * 19,
    "￮",
    "😀",
]
EDGE_CASE_DATES = [
    None,
    "",
    "2023-02-30",
    "2023-1-5",
    "01/02/2023",
    " 2023-01-05",
    "0000-01-01",
]
EDGE_CASE_DATES += ["0001-01-01", "1582-10-10", "9999-12-31"]
EDGE_CASE_TEXTS = [None, "", 'say "hi" \\ ', "Zoë 😀", "n" * 3000]
EDGE_CASE_EMAILS = [
    None,
    "",
    "nobody",
    "a@b@c",
    "a@",
    "a@ ALL ",
    "É@lab.example",
    "é@lab.example",
]
FORMULAS = [
    "CH3OH",
    "CH4O",
    "OCH4",
    "C2H6O",
    "HOC2H5",
    "CCl4",
    "Cl4C",
    "CO",
    "Co",
    "NaCl",
]
EDGE_CASE_FORMULAS = [
    None,
    "",
    "ch4o",
    "C0",
    "C01",
    "C12345",
    "Ca(OH)2",
    "CH4O ",
    "CH" * 4000,
]
EDGE_CASE_RUN_TIMES = [None, 0, -1, 10**12]
EDGE_CASE_FIELDS = [
    "",
    "NA",
    "N/A",
    "NaN",
    "NULL",
    "null",
    " 12 ",
    "1,250",
    "12 min",
    "1e3",
    '"5"',
    ",",
]


def create_arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    fields = [column.split() for column in SCHEMAS.get(schema, schema).split(", ")]
    arrow_schema = pa.schema(
        [(name, ARROW_TYPES[data_type]) for name, data_type in fields]
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame with a named table's schema or a DDL schema. Pad short rows with nulls."""
    return spark.createDataFrame(
        create_arrow_table(schema, rows), SCHEMAS.get(schema, schema)
    )


def make_experiment(
    user_id="1", compounds="1", run_time=10, experiment_id="1", started=0, received=0
):
    """Build an experiment row. `started` and `received` are offsets in minutes from `START`."""
    timestamps = [
        None if t is None else START + timedelta(minutes=t) for t in (started, received)
    ]
    return (experiment_id, user_id, compounds, run_time, *timestamps)


def write_tables(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write all tables as Parquet, leaving unspecified ones empty, and return the directory path."""
    data_dir.mkdir(exist_ok=True)
    schemas = {
        **SCHEMAS,
        "lineitem": "l_orderkey bigint, l_linenumber int, shipped timestamp_ntz",
    }
    for name, schema in schemas.items():
        pq.write_table(
            create_arrow_table(schema, tables.get(name, [])),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def line(*fields: object) -> str:
    return ",\t".join("" if field is None else str(field) for field in fields)


def write_feeds(base_dir: Path, users=(), compounds=(), experiments=()) -> FeedFolders:
    """Create one directory per feed, each containing a CSV file with a header and the given records."""
    for feed, records in zip(FEEDS, (users, compounds, experiments)):
        (base_dir / feed.name).mkdir(parents=True)
        text = "\n".join(line(*fields) for fields in (feed.columns, *records))
        (base_dir / feed.name / "delivery.csv").write_text(text, encoding="utf-8")
    return FeedFolders(*(str(base_dir / feed.name) for feed in FEEDS))


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate small tables with nulls, duplicates, ties, malformed values and skew on one user."""
    rng = random.Random(seed)

    def inject_edge_case(edge_cases: list, default: object, probability: float = 0.2):
        return rng.choice(edge_cases) if rng.random() < probability else default

    def make_id(cardinality: int):
        return inject_edge_case(EDGE_CASE_IDS, str(rng.randrange(cardinality)), 0.12)

    def make_timestamp() -> datetime:
        days = rng.choice(
            [0, 1, 29, 30, 31, 60, 114, 206, 237, 267, 298, rng.randrange(330)]
        )
        offset = timedelta(
            days, minutes=15 * rng.randrange(14), microseconds=rng.choice([0, 0, 1])
        )
        return START + offset

    def make_user() -> tuple:
        email = rng.choice(["u{}@Lab.example", "U{}@lab.example ", "u{}@b.example"])
        email = inject_edge_case(EDGE_CASE_EMAILS, email.format(rng.randrange(25)))
        signup_date = inject_edge_case(
            EDGE_CASE_DATES, f"2025-{rng.randint(1, 6):02}-09"
        )
        return (
            make_id(45),
            inject_edge_case(EDGE_CASE_TEXTS, "Doe, Jo"),
            email,
            signup_date,
        )

    def make_compound() -> tuple:
        name = inject_edge_case(EDGE_CASE_TEXTS, f"Salt {rng.randrange(99)}")
        return (
            make_id(30),
            name,
            inject_edge_case(EDGE_CASE_FORMULAS, rng.choice(FORMULAS), 0.3),
        )

    def make_user_experiment() -> tuple:
        compound_ids = [make_id(12) or "" for _ in range(rng.randrange(5))]
        long_id_list = [str(item) for item in rng.sample(range(40), 25)]
        compound_ids = inject_edge_case(
            [long_id_list, ["1", "2", "3", "10", "4"], ["3", "2", "1", "10"]],
            compound_ids,
        )
        run_time = inject_edge_case(EDGE_CASE_RUN_TIMES, rng.randint(5, 40), 0.15)
        user_id = inject_edge_case(["42"], make_id(rng.choice([20, 60])), 0.35)
        delimited_ids = inject_edge_case([None], ";".join(compound_ids), 0.1)
        started_at = inject_edge_case([None], make_timestamp(), 0.1)
        return (
            make_id(300),
            user_id,
            delimited_ids,
            run_time,
            started_at,
            make_timestamp(),
        )

    def make_rows_with_duplicates(row_factory, count: int) -> list[tuple]:
        rows = [row_factory() for _ in range(count)]
        rows += rng.choices(rows, k=count // 5)
        return rng.sample(rows, len(rows))

    def make_feed_rows(columns: list[str], row_factory) -> list[tuple]:
        def make_record() -> str:
            *leading_fields, last_field = row_factory()[: len(columns)]
            full_line = line(
                *leading_fields, inject_edge_case(EDGE_CASE_FIELDS, last_field)
            )
            return inject_edge_case(
                [
                    "",
                    "  ",
                    "\t",
                    full_line + "\t",
                    full_line + ",\tx",
                    line(*leading_fields),
                ],
                full_line,
            )

        header = line(*columns)
        records = [make_record() for _ in range(60)]
        lines_by_file = {
            "a.csv": [header, *records[:30]],
            "_b é+%41*.csv": ["", " ", header, *records[25:], header, ""],
            "site/007": [header.replace(",", ""), *records[:5], make_record() + "\r"],
            "numbers.csv": [
                "a\tb\tc\td",
                " 1\t1\t1.5\t1",
                "-2 \tNA\t.5e3",
                "1\t2\t3\t4\tfive",
            ],
            "header only.csv": [header],
            "blank.csv": ["", " "],
            "commas.csv": [",".join(columns), "1,2,3"],
        }
        arrival_times = {
            name: START + timedelta(hours=rng.randint(1, 2)) for name in lines_by_file
        }
        rows = [
            (name, line_number, text, arrival_times[name])
            for name, lines in lines_by_file.items()
            for line_number, text in enumerate(lines, start=1)
        ]
        return rng.sample(rows, len(rows))

    edit_ids = iter(rng.sample(range(1000), 1000))

    def make_edit() -> tuple:
        method = rng.choice(["PUT", "PATCH", "PATCH", "PATCH", "DELETE", "put", "POST"])
        user_id, *fields = make_user()
        payload = [inject_edge_case([None], field, 0.4) for field in fields]
        return (
            next(edit_ids),
            user_id,
            method,
            *payload,
            START + timedelta(days=rng.randrange(3)),
        )

    row_factories = (make_user, make_compound, make_user_experiment)
    return {
        "lab_users": make_rows_with_duplicates(make_user, 60),
        "compounds": make_rows_with_duplicates(make_compound, 50),
        "user_experiments": make_rows_with_duplicates(make_user_experiment, 400),
        "user_edits": make_rows_with_duplicates(make_edit, 120),
        "lineitem": [
            (1, 1, START + timedelta(minutes=150)),
            (2, None, None),
            (2, None, None),
        ],
        **{
            feed.name: make_feed_rows(feed.columns, row_factory)
            for feed, row_factory in zip(FEEDS, row_factories)
        },
    }
