"""Variants of the small test tables that are either empty or extended with edge-case rows.

All added rows are synthetic, including the deliberately malformed lines and documents.
"""

import random
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from epimart.datasets import CASES, DATASETS, INDICATORS, VACCINATIONS, Dataset
from tests.builders import make_csv_line, make_file_lines
from tests.comparison import TABLES

NAMES = [
    None,
    "",
    " ",
    "0",
    "NA",
    "Oddland",
    "ODDLAND",
    "Oddland ",
    "Val d'Éspoir",
    'The "Quoted", Isles',
    "Back\\slash",
    "Two\nLines",
    "#Hash",
    "A NAME OF MORE THAN TWENTY LETTERS",
    "A NAME OF MORE THAN ",
    "𝔘nicodia",
]
CODES = [None, "", " ", "NA", "ODD", " odd ", "ODD2", "Oddland"]
DATES = [
    None,
    "",
    "2021-02-30",
    "2021-1-5",
    "2021-01-05 ",
    "05/01/2021",
    "0000-01-01",
    "2020-02-29",
    "2020-12-31",
    *(f"2021-01-{day:02}" for day in (1, 3, 4, 8, 15, 17, 18, 22, 29)),
]
EDGE_VALUES_BY_TYPE = {
    "string": [None, "", " ", "NA", "Norvath", "a, b ,,a", "a/b"],
    "bigint": [None, 0, 1, -7, 250, 2**31, -(2**31) - 1, 5 * 10**9],
    "double": [None, float("nan"), 0.0, 0.125, 2.5, -2.5, 15.0, 2.0**24 + 0.375],
}
NUMBER_FIELDS = [
    *(
        "17",
        "+17",
        "17.",
        ".5",
        "-0.5",
        "2.5",
        "1.2e3",
        "1E-400",
        '"17"',
        "NA",
        '"NaN"',
        "-nan",
    ),
    *(" 17", "17 ", "1d", "0x1F", "Infinity", "1e999", "-", ".", "1e", '"1,204"', "١٧"),
]
DOCUMENT_BODIES = [
    "",
    "null",
    "12",
    '"text"',
    "[]",
    '[{"country": "Oddland"}]',
    "{}",
    '{"country": "Oddland"',
    "{'country': 'Oddland'}",
    '{"country": "Oddland"} and more',
    '{"COUNTRY": "Oddland", "extra": {"nested": [1]}, "": null, "a.b": false}',
]
JSON_NUMBERS = [
    "12",
    "12.0",
    "2.5",
    "-2.5",
    "1.2e3",
    "null",
    '"12"',
    '"NaN"',
    '""',
    "true",
    "[1]",
]


def write_empty_tables(source_dir: str, output_dir: Path) -> str:
    for name in TABLES:
        schema = pq.read_schema(f"{source_dir}/{name}.parquet")
        pq.write_table(schema.empty_table(), output_dir / f"{name}.parquet")
    return str(output_dir)


def write_edge_case_tables(source_dir: str, output_dir: Path) -> str:
    """Write each table as a directory of two files: the source rows and the edge-case rows."""
    choose = random.Random(7).choice
    edge_rows = {dataset.name: _make_reports(dataset, choose) for dataset in DATASETS}
    edge_rows |= {
        "countries": _make_features(),
        "csv_lines": _lines(),
        "stored_docs": _make_documents(),
        "case_updates": _make_updates(choose),
    }
    for name in TABLES:
        source = _round_to_eighths(pq.read_table(f"{source_dir}/{name}.parquet"))
        target = output_dir / f"{name}.parquet"
        target.mkdir()
        pq.write_table(source, target / "given.parquet")
        pq.write_table(
            pa.Table.from_pylist(edge_rows[name], source.schema),
            target / "added.parquet",
        )
    return str(output_dir)


def _round_to_eighths(table: pa.Table) -> pa.Table:
    """Round double columns to multiples of 1/8.

    Eighths are exactly representable in binary, so summation order can't affect rounding ties.
    """
    columns = [
        pc.round_to_multiple(c, 0.125) if c.type == pa.float64() else c for c in table
    ]
    return pa.table(columns, schema=table.schema)


def _make_reports(dataset: Dataset, choose) -> list[dict]:
    options = {
        field.name: EDGE_VALUES_BY_TYPE[field.dataType.simpleString()]
        for field in dataset.schema
    }
    options |= {
        dataset.name_column: NAMES,
        dataset.code_column: CODES,
        dataset.date_column: DATES,
    }
    rows = [
        {name: choose(values) for name, values in options.items()} for _ in range(400)
    ]
    return [*rows, *rows[:40], {}, {}]


def _make_updates(choose) -> list[dict]:
    times = [datetime(2021, 4, day, 2) for day in (9, 10, 11)]
    updates = [
        {
            "update_id": i,
            "received_at": choose(times),
            "withdrawn": choose([False, True]),
            **report,
        }
        for i, report in enumerate(_make_reports(CASES, choose))
    ]
    return [*updates, *updates[:30]]


def _make_features() -> list[dict]:
    geometries = [
        None,
        "",
        "[]",
        '{"type": 5}',
        '{"type": "Polygon"',
        '{"type": "Point", "coordinates": [1, 2]}',
        '{"type": "MultiPolygon"}',
        '{"type": "MultiPolygon", "coordinates": 3}',
        '{"coordinates": [],\n "type": "MultiPolygon"}',
        '{"inner": {"type": "Polygon"}}',
    ]
    features = [{"id": "ODD", "properties": {"name": name}} for name in NAMES]
    return [
        *features,
        *features[-3:],
        *({"geometry": geometry} for geometry in geometries),
        {},
    ]


def _lines() -> list[dict]:
    numeric_columns = {
        VACCINATIONS: ["total_vaccinations", "people_vaccinated_per_hundred"],
        CASES: ["dailyconfirmed", "totalrecovered"],
        INDICATORS: ["new_deaths", "median_age"],
    }
    lines = make_file_lines("only_a_header.csv", CASES, []) + [
        ("notes.csv", 2, "notes", "a,b")
    ]
    for dataset, columns in numeric_columns.items():
        valid_line = make_csv_line(
            dataset, **{dataset.name_column: '"The ""Quoted"", Isles"'}
        )
        records = [
            valid_line,
            valid_line,
            "",
            " ",
            valid_line + ",",
            valid_line[:-1],
            make_csv_line(dataset),
        ]
        records.append(make_csv_line(dataset, **{columns[0]: 2**63}))
        for column in columns:
            for field in NUMBER_FIELDS:
                records.append(
                    make_csv_line(
                        dataset, **{dataset.name_column: "Newland", column: field}
                    )
                )
        lines += make_file_lines(f"awkward_{dataset.name}.csv", dataset, records)
    columns = ("file_name", "line_no", "dataset", "line")
    return [dict(zip(columns, row, strict=True)) for row in lines]


def _make_documents() -> list[dict]:
    bodies = list(DOCUMENT_BODIES)
    for value in JSON_NUMBERS:
        names = (f'"{d.name_column}": "Caf\\u00e9 \\"Odd\\"\\/land"' for d in DATASETS)
        metrics = (
            f'"{name}": {value}'
            for name in ("new_deaths", "median_age", "dailyconfirmed")
        )
        bodies.append(" {" + ", ".join([*metrics, *names]) + "}\n")
    return [
        {"doc_id": f"{collection}-{i}", "dataset": collection, "body": body}
        for collection in (*(dataset.name for dataset in DATASETS), "notes")
        for i, body in enumerate(bodies)
    ]
