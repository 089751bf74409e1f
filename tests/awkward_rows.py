"""Synthetic test rows, including deliberately malformed records and boundary values."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

INT_MAX, INT_MIN = 2**31 - 1, -(2**31)
# Later than any sequence number or timestamp in the stored tables.
SEQ, TS = 10**15, 1_741_300_000


def at(seconds: float) -> datetime:
    return datetime.fromtimestamp(TS, UTC) + timedelta(seconds=seconds)


def numbered(rows: list[tuple]) -> list[tuple]:
    return [(SEQ + 7 * index, *row) for index, row in enumerate(rows)]


CSV_EDGE_CASES = [
    "sensor_1,1000,+007",
    '"sensor_1","2000","-3"',
    '"",3000,4',
    '"a ""b"", c",4000,5',
    '"cost$1\\",4000,5',
    'stray"quote,5000,6',
    '"open,6000,7',
    '"closed"x,7000,8',
    f"sensor_1,-1,{INT_MAX}",
    f"sensor_1,0,{INT_MIN}",
    f"sensor_1,1,{INT_MAX + 1}",
    "sensor_1,253402300800000,1",
    "sensor_1,9223372036854775807,1",
    "sensor_1,9223372036854775808,1",
    "sensor_1,٣,1",
    "sensor_1,1,1,",
    ",,",
    "#note,1,1",
    "\ufeffsensor_1,8000,9",
]
JSON_EDGE_CASES = [
    '{"id":"a","ts":1,"vc":2} x',
    '{"id":"a"}{"id":"b"}',
    '{"id":"a"},{"id":"b"}',
    '{"id":"a"}],"seal":0}',
    '[{"id":"a"}]',
    "{'id':'a'}",
    '{"ts":1.0}',
    '{"ts":"1"}',
    '{"ts":01}',
    '{"ts":true}',
    f'{{"vc":{INT_MAX + 1}}}',
    f'{{"vc":{INT_MIN},"ID":"x","corrupt":"y","seal":1,"more":{{"ts":[1.5]}}}}',
    '\n{"id":"\\u00e9\\n"}\t',
    "null",
    " ",
    None,
]
NUMBER_EDGE_CASES = [
    "-0",
    "+4",
    "-7",
    "4 ",
    "４",
    "0" * 30 + "2",
    *map(str, (INT_MIN, INT_MAX, INT_MAX + 1)),
]
TEXT_EDGE_CASES = [
    "",
    "   ",
    " a  b ",
    "a\tb a b",
    "\ufeffmark",
    "é e\u0301",
    "a.b|c a.b|c",
]

EDGE_CASE_ROWS = {
    "sensor_readings": [
        (-3, "early", -7, 1, datetime(2025, 3, 2, 23, 59, 59, 999999, UTC)),
        (-2, "early", -5, 2, datetime(2025, 3, 3, tzinfo=UTC)),
        *numbered(
            [
                ("sensor_1", TS, INT_MAX, at(0)),
                ("sensor_1", TS, INT_MAX, at(0)),
                ("sensor_1", TS + 3, INT_MIN, at(1)),
                ("sensor_1", TS + 3, 30, at(6)),
                ("sensor_2", TS + 3, 30, at(6)),
                (None, TS + 40, None, at(7)),
                ("q\"u|o'te", None, 5, at(8)),
                ("q\"u|o'te", TS + 4, 6, at(7.5)),
                ("", TS + 11, 0, at(9)),
                ("___", TS + 4, None, at(9)),
                ("_a__b__", TS + 2, 16, at(10)),
                ("🌊", 0, 10, at(10)),
            ]
        ),
    ],
    "sensor_lines": numbered([(record,) for record in CSV_EDGE_CASES]),
    "sensor_messages": [
        (offset, 9, topic, at(-offset * 40_000), payload)
        for topic, payloads in (
            ("sensor", JSON_EDGE_CASES),
            ("topic_source_sensor", CSV_EDGE_CASES),
        )
        for offset, payload in [*enumerate(payloads), (0, payloads[0])]
    ],
    "text_lines": numbered(
        [(feed, line, at(0)) for line in TEXT_EDGE_CASES for feed in ("a", "A")]
    ),
    "number_lines": numbered(
        [(feed, line) for line in NUMBER_EDGE_CASES for feed in ("c", "d")]
    ),
    "switch_commands": numbered([("1", at(0)), ("2", at(0)), ("1", at(0.000001))]),
    "user_behavior": [
        *[(1, 1, 1, behavior, TS) for behavior in ("pv", "pv", "cart", "buy")],
        (1, 1, 1, "buy", TS + 3599),
        (1, 1, 1, "buy", TS + 3600),
        (1, None, 1, "fav", TS + 1800),
        (1, 2, 1, "pv", TS + 5401),
        (2, 1, 1, "cart", -2),
        (2, 1, 1, "pv", -1),
        (2, 1, 1, "buy", 0),
        (None, None, None, "pv", TS + 90_000),
        (None, None, None, None, None),
    ],
    "marketing_events": [
        (1, "install", "b", TS * 1000),
        (1, "install", "B", TS * 1000),
        (1, "install", "late", TS * 1000 + 1),
        (2, "install", "", -1),
        (None, "ab", "c", None),
        (None, "b", "ca", None),
        (None, None, None, None),
    ],
    "order_events": [
        (1, "create", "", TS),
        (1, "pay", "x1", TS + 900),
        (2, "create", "", TS),
        (2, "pay", "x1", TS + 899),
        (3, "pay", None, TS - 1),
        (3, "create", "x1", TS),
        (4, "create", "", -5),
        (4, "create", "", TS),
        (4, "pay", "x2", TS),
        (5, "create", "", TS),
        (5, "pay", "", TS),
        (None, "pay", "x2", TS),
        (None, "pay", "x2", TS),
    ],
    "pay_receipts": [
        ("x1", None, TS + 905),
        ("x1", None, TS + 905),
        ("x2", "p", TS - 5),
        ("", "p", TS),
    ],
    "shop_log_lines": numbered(
        [
            ("audit", "1,2,3"),
            ("", ""),
            ("behavior", "+01,2,3,pv,4,extra"),
            ("behavior", "1,2,3,pv,5"),
            ("behavior", f"1,2,{INT_MAX + 1},pv,5"),
            ("order", "1,,x9,2"),
            ("order", "1,pay,x9"),
            ("receipt", "x9,,3"),
            ("receipt", "x9,p,"),
        ]
    ),
    "login_events": numbered(
        [
            *[(1, "192.0.2.1", "fail", TS + second) for second in (0, 2, 1, 5)],
            (1, None, None, TS + 5),
            (1, "", "fail", TS + 5),
            (2, "192.0.2.1", "fail", TS + 2),
        ]
    ),
}


def write_edge_case_tables(source_dir: Path, target_dir: Path) -> None:
    for name, rows in EDGE_CASE_ROWS.items():
        base_table = pq.read_table(source_dir / f"{name}.parquet")
        records = [dict(zip(base_table.column_names, row)) for row in rows]
        edge_cases = pa.Table.from_pylist(records, base_table.schema)
        pq.write_table(
            pa.concat_tables([edge_cases, base_table]), target_dir / f"{name}.parquet"
        )
