"""Variants of the smallest test tables. All added names, numbers and corrupted texts are synthetic."""

from collections.abc import Callable
from datetime import datetime
from math import inf, nan
from pathlib import Path

import pyarrow.parquet as pq
from pyarrow import Table

START = "<|startoftext|>\n"
END = "\n<|endoftext|>"
NOON = datetime(2024, 3, 10, 12)

# The ligature sorts first by code point; the emoji sorts first by UTF-16 code unit.
LIGATURE, EMOJI = "ﬁ", "\U0001f600"

EDGE_CASE_TRANSACTIONS = [
    {},
    {},
    {
        "trans_id": 5,
        "trans_amount": nan,
        "balance_after_trans": inf,
        "trans_type": "[NAN]",
        "trans_k_symbol": EMOJI,
    },
    {
        "trans_id": 6,
        "trans_amount": 0.0,
        "balance_after_trans": -inf,
        "trans_k_symbol": LIGATURE,
    },
    {
        "trans_id": 6,
        "trans_amount": -0.0,
        "balance_after_trans": -inf,
        "trans_k_symbol": LIGATURE,
    },
]

# Omitted columns default to null. Ids are generated for tables with an id column.
EDGE_CASE_ROWS = {
    "real_transactions": EDGE_CASE_TRANSACTIONS,
    "fake_transactions": [
        *EDGE_CASE_TRANSACTIONS,
        {"trans_operation": "never real", "trans_date": -4},
    ],
    "trial_transactions": [
        {
            "run_name": "real",
            "out_id": 1e30,
            "out_account": -0.6,
            "out_amount": nan,
            "out_day": 2.9,
        },
        {"run_name": "blank"},
        {"run_name": "blank"},
    ],
    "incidents": [
        {"event_year": ""},
        {
            "event_year": " ",
            "race": EMOJI,
            "fatalities": -3,
            "geo_precision": 10,
            "event_date": datetime(1969, 1, 1),
        },
        {
            "event_year": "2020",
            "race": LIGATURE,
            "fatalities": 100,
            "geo_precision": -1,
            "gender": "\x00",
        },
        {
            "event_year": "2024",
            "updated_at": datetime(2024, 3, 10, 2, 30),
            "fatalities": 101,
        },
    ],
    "incident_feed": [
        {},
        {"event_year": "　 "},
        {
            "event_year": "x",
            "data_id": "1e19",
            "fatalities": "$-2,0.5",
            "event_date": "2/30/2020",
        },
        {
            "event_year": "x",
            "data_id": "٣",
            "fatalities": "1d",
            "event_date": "29 FEBRUARY 2020",
        },
        {"event_year": "x", "in_country": "tRuE", "notes": 'a\r\n"b"\\'},
        {
            "event_year": "x",
            "data_id": "NaN",
            "fatalities": ".5",
            "updated_at": "2024-03-10 02:30:00",
        },
        {
            "event_year": "x",
            "event_date": "13/1/2020",
            "updated_at": "123456789",
            "time_precision": "$",
        },
    ],
    "census_extract": [
        {},
        {
            "age": " 4e1",
            "ssn": "000-00-0000",
            "spouse_ssn": "  0-0-7",
            "sex": "na",
            "children": "-0",
            "remark": " NA ",
        },
        {
            "hourly_rate": "+.5",
            "ssn": "1000000000",
            "interview_date": "31/12/2020",
            "education": "\tNULL",
        },
    ],
    "case_records": [
        {},
        {"firstname": "", "lastname": "", "description": ""},
        {
            "firstname": EMOJI,
            "lastname": " \r",
            "address": '"#,\\"',
            "description": f"a\r\nb{END}\n",
            "age": -1,
        },
        {"firstname": LIGATURE, "lastname": "[NAN]", "description": "long " * 9_000},
    ],
    "donor_cases": [
        {},
        {},
        {"firstname": ""},
        {"firstname": LIGATURE, "description": "long " * 9_000},
    ],
    "text_samples": [
        {
            "sample_id": -index,
            "run_name": "odd",
            "sampled_at": NOON,
            "sample_text": text,
        }
        for index, text in enumerate(
            [
                None,
                START + END.lstrip(),
                START + END,
                f"{START}\n\n{END}",
                f"{END}{START}a\nb\nc",
                f"{EMOJI}{START}a\r\n{EMOJI}\r\nc\r{END}\n{START}x{END}\n{START}{START}b\nc{END}{END[1:]}{EMOJI}",
            ],
            1,
        )
    ],
    "entity_documents": [
        {
            "index_name": index,
            "doc_key": key,
            "doc_version": version,
            "indexed_at": NOON,
            "entity_count": entities,
        }
        for index, key, version, entities in [
            ("odd", "a", 2, None),
            ("odd", "a", 1, [("GONE", 4)]),
            (
                "odd",
                "b",
                1,
                [("TWICE", 1), None, (None, 9), ("TWICE", None), ("twice", 7)],
            ),
            ("ODD", "b", 1, [("ZERO", 0)]),
        ]
    ],
    "name_pool": [],
    "saved_descriptions": [],
}

# Columns set to a constant or to null in every row.
CONSTANT_COLUMNS = {
    "real_transactions": {
        "trans_amount": 0.1,
        "account_id": None,
        "trans_operation": "ONLY",
    },
    "fake_transactions": {"balance_after_trans": 0.7, "trans_k_symbol": None},
    "incidents": {"fatalities": 0, "race": "", "updated_at": None, "geo_precision": 2},
    "case_records": {"firstname": "Abc", "address": None, "age": None},
}


def _transform_tables(
    source: Path, target: Path, transform: Callable[[str, list[dict]], list[dict]]
) -> str:
    for name in EDGE_CASE_ROWS:
        table = pq.read_table(source / f"{name}.parquet")
        pq.write_table(
            Table.from_pylist(transform(name, table.to_pylist()), table.schema),
            target / f"{name}.parquet",
        )
    return str(target)


def write_edge_case_tables(source: Path, target: Path) -> str:
    """Write the tables with edge-case rows appended and one row duplicated to make up a third of the data."""

    def add_edge_cases(name: str, rows: list[dict]) -> list[dict]:
        extra_rows = EDGE_CASE_ROWS[name] and [
            *EDGE_CASE_ROWS[name],
            *[rows[0]] * (len(rows) // 2),
        ]
        return rows + [
            _with_named_entities(row) | {"id": -index}
            for index, row in enumerate(extra_rows, 1)
        ]

    return _transform_tables(source, target, add_edge_cases)


def _with_named_entities(row: dict) -> dict:
    def to_struct(entity: object) -> object:
        return (
            dict(zip(("entity_type", "mentions"), entity))
            if isinstance(entity, tuple)
            else entity
        )

    return (
        row | {"entity_count": list(map(to_struct, row["entity_count"]))}
        if row.get("entity_count")
        else row
    )


def write_degenerate_tables(source: Path, target: Path) -> str:
    """Write small tables with constant and all-null columns; ``real_transactions`` also gets two-valued columns."""

    def make_degenerate(name: str, rows: list[dict]) -> list[dict]:
        if name == "real_transactions":
            rows = [
                row
                | {
                    "trans_date": row["id"] % 2 * 9,
                    "trans_type": "AB"[row["id"] % 3 % 2],
                }
                for row in rows[:40]
            ]
        return (
            [row | CONSTANT_COLUMNS[name] for row in rows[:70]]
            if name in CONSTANT_COLUMNS
            else rows
        )

    return _transform_tables(source, target, make_degenerate)
