"""Small input tables covering edge cases. All data, including the malformed CSV, is synthetic."""

from __future__ import annotations

import math
import random
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from cardsieve.schema import TABLE_SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}
_SCHEMAS = TABLE_SCHEMAS | {
    "saved_models": (
        "model_name string, active_from timestamp_ntz, intercept double, threshold double, "
        "weight_amount double, weight_weekend double, weight_night double, "
        "scale_amount double, scale_weekend double, scale_night double"
    )
}

MAX_ID = 2**63 - 1

EDGE_CASE_TIMESTAMPS = [
    None,
    datetime(1970, 1, 1),
    datetime(1969, 12, 31, 23, 59, 59, 999_999),
    datetime(2024, 2, 29, 6, 59, 59, 999_999),
    datetime(2024, 12, 2, 14),
    datetime(2025, 1, 1),
    datetime(2025, 1, 31, 23, 59, 59, 500_000),
    datetime(2025, 2, 1),
    # These fall in a DST gap and a DST overlap, respectively, in the test session's time zone.
    datetime(2025, 3, 9, 2, 30),
    datetime(2024, 11, 3, 1, 30),
]
EDGE_CASE_AMOUNTS = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -0.0,
    -250.0,
    1e-7,
    9e5,
    -9e5,
]
EDGE_CASE_MEMOS = [
    None,
    "",
    " ",
    "  padded ",
    "a,b",
    '"',
    '""',
    'say "hi", twice',
    "back\\slash\\",
    "two\nlines",
    "carriage\rreturn",
    "both\r\nkinds\n",
    "#not a comment",
    "\ttab",
    "null",
    "é",
    "e\N{COMBINING ACUTE ACCENT}",
    "🧾 店",
    "long, " * 3000,
]


def write_table(path: Path, table_name: str, rows: Sequence[Sequence]) -> None:
    """Write ``rows`` to the Parquet file ``path`` with the schema of input table ``table_name``."""
    columns = [column.split() for column in _SCHEMAS[table_name].split(", ")]
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in columns]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema), path
    )


def write_tables(data_dir: Path, tables: Mapping[str, Sequence[Sequence]]) -> str:
    """Write all input tables. Omitted ones are empty, but saved models default to ``MODELS``."""
    for name in _SCHEMAS:
        rows = tables.get(name, MODELS if name == "saved_models" else [])
        write_table(data_dir / f"{name}.parquet", name, rows)
    return str(data_dir)


MODELS = [
    ("pilot", datetime(2024, 2, 1), -3.9, 0.5, 0.6, 0.0, -0.07, 0.017, 0.0, 3.6),
    ("flat", datetime(2024, 12, 2, 14), 0.0, 0.5, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0),
    (
        "live",
        datetime(2024, 12, 2, 14),
        -4.83,
        0.5,
        1.21,
        0.19,
        0.38,
        0.0142,
        2.17,
        3.69,
    ),
    ("candidate", None, -4.5, 0.3, 0.83, 0.33, 0.6, 0.0135, 2.16, 3.7),
]


def generate_edge_case_tables(seed: int = 0, n_rows: int = 1500) -> dict[str, list]:
    """Generate shuffled rows for the input tables, keyed by table name."""
    rng = random.Random(seed)
    feed = _generate_feed(rng, n_rows // 3)
    upload_files, upload_lines = _generate_uploads()
    tables = {
        "card_transactions": _generate_transactions(rng, n_rows),
        "dataset_records": [
            (1, "same name", "a.csv", None),
            (3, "same name", "b.csv", "🧾" * 61),
            (7, "no rows", "c.csv", ""),
            (9, "a/b", "d.csv", "x" * 60),
            (-2, "negative", "e.csv", "line\nbreak"),
        ],
        "upload_files": upload_files,
        "upload_lines": upload_lines,
        "browse_requests": _generate_requests(rng),
        "transaction_feed": feed,
        "label_reports": _generate_reports(rng, feed, n_rows // 3),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _maybe_inject_edge_case(
    rng: random.Random, value: object, edge_cases: Sequence
) -> object:
    return rng.choice(edge_cases) if rng.random() < 0.12 else value


def _generate_customer_id(rng: random.Random) -> int | None:
    customer_id = 7 if rng.random() < 0.4 else rng.randrange(40)
    return _maybe_inject_edge_case(rng, customer_id, [None, 0, -3, MAX_ID, -MAX_ID - 1])


def _generate_transactions(rng: random.Random, n_rows: int) -> list[tuple]:
    row_ids = [-MAX_ID - 1, MAX_ID, *rng.sample(range(-(10**15), 10**15), n_rows - 2)]
    rows = []
    for row_id in row_ids:
        dataset_id = _maybe_inject_edge_case(
            rng, rng.choice([1, 3, 5, 9, 9, 9]), [-2, 10, 11, 12, 13, 14, 15]
        )
        if rng.random() < 0.2:
            rows.append(
                (
                    row_id,
                    dataset_id,
                    0,
                    datetime(2025, 1, 5, 3),
                    7,
                    1,
                    80.0,
                    0,
                    "a copy",
                )
            )
            continue
        amount = round(rng.lognormvariate(4.3, 0.9), rng.choice([-1, 2]))
        label = int(rng.random() < 1 / (1 + math.exp(3 - amount / 100)))
        offset = timedelta(
            hours=7 * rng.randrange(400), microseconds=rng.choice([0, 0, 1, -1])
        )
        rows.append(
            (
                row_id,
                dataset_id,
                _maybe_inject_edge_case(rng, rng.randrange(n_rows), [None, -1, MAX_ID]),
                _maybe_inject_edge_case(
                    rng, datetime(2024, 11, 1) + offset, EDGE_CASE_TIMESTAMPS
                ),
                _generate_customer_id(rng),
                _maybe_inject_edge_case(rng, rng.randrange(150), [None, 1, -1]),
                _maybe_inject_edge_case(rng, amount, EDGE_CASE_AMOUNTS),
                (
                    None
                    if dataset_id == 14
                    else _maybe_inject_edge_case(rng, label, [None, 2, 10, -1])
                ),
                _maybe_inject_edge_case(rng, "shop", EDGE_CASE_MEMOS),
            )
        )
    return rows


def _generate_requests(rng: random.Random) -> list[tuple]:
    customers = [
        " 7 ",
        "+7",
        "007",
        "-3",
        "-0",
        " ",
        "7.0",
        "seven",
        "7\n",
        "\t7",
        "٧",
        "1e1",
    ]
    customers += [str(MAX_ID), str(MAX_ID + 1), str(-MAX_ID - 1)]
    months = [
        "1-2025",
        "13-2024",
        "00-2025",
        "2025-01",
        "01-2025 ",
        "01-2025\n",
        " ",
        "01-0000",
    ]
    months += ["12-1969", "01-1970", "12-9999"]
    return [
        (
            request_id,
            rng.choice([1, 3, 9, 9, 9, 9, 9, 5, 7, -2]),
            rng.choice(
                [None, "", "7", "0", rng.choice(customers), rng.choice(customers)]
            ),
            rng.choice([None, "", "", "01-2025", "12-2024", rng.choice(months)]),
            _maybe_inject_edge_case(
                rng, rng.choice([None, 0, 1, 49, 50, 130, 400]), [-1, 10**6, MAX_ID]
            ),
            _maybe_inject_edge_case(
                rng, rng.choice([None, 1, 50, 51, 1000]), [-1, 0, 2**31 - 1]
            ),
        )
        for request_id in range(400)
    ]


def _generate_feed(rng: random.Random, n_messages: int) -> list[tuple]:
    delays = [0, 0, 5, 3600, 3600.000001, 200_000, -9 * 3600]
    messages = []
    for message_id in [MAX_ID, *range(-5, n_messages)]:
        offset = timedelta(
            minutes=10 * rng.randrange(200), microseconds=rng.choice([0, 0, 0, 1])
        )
        event_time = datetime(2025, 3, 8, 12) + offset
        message = (
            message_id,
            event_time + timedelta(seconds=rng.choice(delays)),
            _maybe_inject_edge_case(rng, rng.randrange(n_messages), [None, 0, MAX_ID]),
            _maybe_inject_edge_case(rng, event_time, EDGE_CASE_TIMESTAMPS),
            _generate_customer_id(rng),
            1,
            _maybe_inject_edge_case(
                rng, round(rng.lognormvariate(5, 0.9), 2), EDGE_CASE_AMOUNTS
            ),
        )
        messages += [message] * rng.choice([1, 1, 1, 2, 5])
    return messages


def _generate_reports(
    rng: random.Random, feed: list[tuple], n_reports: int
) -> list[tuple]:
    microsecond = timedelta(microseconds=1)
    day = timedelta(days=1)
    delays = [
        -microsecond,
        0 * microsecond,
        3 * day - microsecond,
        30 * day,
        30 * day + microsecond,
    ]
    reports = []
    for report_id in range(n_reports):
        _, received_at, transaction_id, *_ = rng.choice(feed)
        reported_at = received_at + rng.choice(delays)
        report = (
            report_id,
            transaction_id or 0,
            reported_at,
            rng.choice([0, 0, 1, 1, None, 2]),
        )
        reports += [report] * rng.choice([1, 1, 2])
    return reports


def _generate_uploads() -> tuple[list[tuple], list[tuple]]:
    full_header = (
        ",TRANSACTION_ID,TX_DATETIME,CUSTOMER_ID,TERMINAL_ID,TX_AMOUNT,TX_FRAUD,MEMO"
    )
    wide_header = 'memo,"tx_amount",Tx_DateTime,"Fee, Rate",flag,customer_id,spare,,big'
    minimal_header = "TX_DATETIME,TX_AMOUNT"
    minimal_lines = ["2025-01-04 03:00:00,900", "2025-01-06 12:00:00,"]
    uploads = {
        (1, "n" * 50, "d" * 400, full_header): [
            "0,1,2025-01-04 06:59:59,7,1,900.5,1,plain",
            "0,1,2025-01-04 06:59:59,7,1,900.5,1,plain",
            '1,+2,2025-03-09 02:30:00,-3,1,1e2,0,"a, ""b"", c"',
            '"2","3","2024-02-29 00:00:00","0","1",".5","10","  padded "',
            '3,4,2025-01-01 00:00:00,7,1,5.,-1,""',
            '4,5,1969-12-31 23:59:59,7,1,-2.5E-1,2,"' + 'long "" , ' * 3000 + '"',
            "5,6,2025-02-30 00:00:00,7,1,1,0,impossible day",
            "6,7,2025-01-01 24:00:00,guest,1,1,0,two bad values",
            "7,9223372036854775808,2025-01-01 00:00:00,7,1,1,0,id too long",
            "8,9,2025-01-01 00:00:00,7,1,1,2147483648,label too long",
            "9,10,2025-01-01 00:00:00,7.0,1,1d,0,casts would take these",
            "10,11,2025-01-01 23:59:60,7,1,$3,yes,back\\slash",
            "11,12,2025-01-01 00:00:00",
            "12,13,2025-01-01 00:00:00,7,1,1,0,memo,surplus",
            "13,14,2025-01-01 00:00:00,7,1,1,0,memo,",
            ",,,,,,,",
            "\t",
            "",
            "   ",
            full_header,
        ],
        (2, "店" * 50, None, wide_header): [
            "x,10,2025-01-05 01:00:00,1,true,7,,2025-01-01 00:00:00,2147483647",
            "5,20,2025-02-05 09:00:00,1.5,FALSE,8,,3,2147483648",
        ],
        (3, "semicolons", "", "TX_DATETIME;TX_AMOUNT"): ["2025-01-04 03:00:00;900"],
        (4, "header only", None, full_header): [],
        (5, "no gaps", None, "TX_FRAUD,TX_DATETIME,TX_AMOUNT"): [
            "1,2025-01-04 03:00:00,9,,"
        ],
        (6, "n" * 51, None, minimal_header): minimal_lines,
        (7, "", None, minimal_header): minimal_lines,
        (8, None, "d" * 401, minimal_header): minimal_lines,
        (9, " ", "d" * 401, minimal_header): minimal_lines,
        (10, None, None, None): minimal_lines,
        (11, "empty header", None, ""): ["1", ""],
    }
    upload_lines = [
        (upload[0], text) for upload, lines in uploads.items() for text in lines
    ]
    upload_lines.append((99, "a line of an upload that has no form"))
    return list(uploads), [
        (3 * index, *line) for index, line in enumerate(upload_lines)
    ]
