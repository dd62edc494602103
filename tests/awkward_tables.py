"""Generate small input tables with many ties, boundary values, duplicates and malformed strings.

All data is synthetic, including the corrupted IDs and CSV lines.
"""

from __future__ import annotations

import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tillwise.operators.segments import SEGMENTS
from tillwise.sources.tables import SCHEMAS

NAN, INF = math.nan, math.inf

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

_BOUNDARY_TIMESTAMPS = [
    datetime(*day) + timedelta(microseconds=offset)
    for day in [
        (2009, 12, 1),
        (2010, 6, 1),
        (2010, 12, 9),
        (2011, 3, 9),
        (2011, 6, 30),
        (2011, 12, 9),
        (2011, 12, 31),
    ]
    for offset in (-1, 0, 1)
]

_EDGE_CASE_VALUES = {
    2: [None, "", " C7\t", "c7", "\xa0shared", "shared", "nan"],
    3: [None, "", "p1", " P1 ", "NAN"],
    4: [
        None,
        "",
        'SAID "HI", TWICE',
        "LINE\nBREAK",
        "BACK\\SLASH\\",
        " PADDED\N{IDEOGRAPHIC SPACE}",
        "海" * 3000,
    ],
    5: [None, 0, -3, 50_000, 50_001, 10**12],
    6: [None, datetime(1970, 1, 1), datetime(2031, 4, 17), *_BOUNDARY_TIMESTAMPS],
    7: [
        None,
        NAN,
        INF,
        -INF,
        0.0,
        -0.0,
        -2.5,
        0.0005,
        0.001,
        0.00105,
        0.00115,
        50_000.0,
        50_000.01,
    ],
    8: [
        None,
        "",
        "  ",
        "nan",
        "NaN",
        "-0.5",
        "1e15",
        "12.",
        ".5",
        "Infinity",
        "KÜ 9",
        "\N{GRINNING FACE}",
        "ｚ",
    ],
    9: [None, "", " ", "NORVASK", "Norvask\t"],
}


def write_tables(folder: Path, **rows_by_table: list[tuple]) -> str:
    """Write every input table as Parquet, empty if no rows are given, and return the directory path."""
    for name, schema in SCHEMAS.items():
        arrow_schema = pa.schema(
            [
                (field, _ARROW_TYPES[dtype])
                for field, dtype in map(str.split, schema.split(","))
            ]
        )
        records = [
            dict(zip(arrow_schema.names, row, strict=True))
            for row in rows_by_table.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, arrow_schema),
            folder / f"{name}.parquet",
            row_group_size=500,
        )
    return str(folder)


def generate_edge_case_rows(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate edge-case rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    lines = _generate_invoice_lines(rng)
    return {
        "invoice_lines": lines,
        "extract_lines": _generate_extract_lines(rng, lines),
        "score_requests": _generate_score_requests(rng),
        "campaign_contacts": _generate_campaign_contacts(rng),
        "campaign_scenarios": _generate_campaign_scenarios(rng),
        "channel_costs": [("sms", 0.125), ("direct_mail", 2.5), ("Email", 9.0)],
        "stored_models": [
            (9, 0.5, 30.0, 0.25, 0.5, 0.3, 0.4, 15.0, 70.05, 300.0, 2.0),
            (2, 2.0, 4.0, 3.5, 20.0, 2.0, 3.0, 10.0, 100.0, 40.0, 3.0),
        ],
        "run_settings": [
            (1, True, True, True, 1, 50_000, 0.001, 50_000.0, 0.25, 0.75, 0.35, 0.6),
            (2, False, False, False, -10, 60_000, -5.0, 60_000.0, 0.9, 0.1, 0.8, 0.2),
            (3, True, False, True, 1, 10, NAN, 100.0, 0.0, 1.0, 0.0, 1.0),
            (4, False, True, True, 1, 10, 0.0, NAN, NAN, 0.75, 0.35, 0.6),
            (5, True, True, False, 5, 1, 0.0, 100.0, 0.25, 1.5, 0.35, 0.6),
        ],
    }


def write_edge_case_tables(folder: Path, seed: int = 7) -> str:
    return write_tables(folder, **generate_edge_case_rows(seed))


def _generate_invoice_lines(rng: random.Random) -> list[tuple]:
    lines = []
    for customer_id in range(1, 91):
        # Align timestamps to multiples of 432 seconds (0.005 days) to produce ties in day counts.
        order_time = datetime(2009, 12, 1) + timedelta(
            seconds=432 * rng.randrange(90_000)
        )
        is_wholesale = customer_id == 1
        for order in range(150 if is_wholesale else rng.choice([1, 1, 2, 3, 5, 9])):
            for _ in range(rng.randint(1, 4)):
                id_format = (
                    rng.choice(["{}.0", "{}", " 00{}.7\t", "{}E+00"])
                    if customer_id % 9
                    else "TR-1{}"
                )
                lines.append(
                    [
                        None,
                        rng.choice(
                            [
                                "Year 2009-2010",
                                "Year 2010-2011",
                                "Year 2010-2011",
                                "year 2012",
                            ]
                        ),
                        f"{customer_id}{order:03d}",
                        f"P{rng.randrange(12)}",
                        "TIN MUG",
                        rng.choice([1, 2, 3, 5]),
                        order_time + timedelta(days=rng.choice([0] * 9 + [0.5, 40])),
                        rng.choice([0.125, 0.005, 1.005, 2.675, 10.0, 10.0, 99.99]),
                        id_format.format(customer_id),
                        rng.choice(["Upper Albrenne"] * 4 + ["Norvask"]),
                    ]
                )
            order_time += timedelta(
                days=rng.choice(
                    [0, 1, 2] if is_wholesale else [0, 0.005, 7, 30, 89.995, 90, 120]
                )
            )
    for _ in range(3):
        for column_index, values in _EDGE_CASE_VALUES.items():
            for value in values:
                lines.append(list(rng.choice(lines)))
                lines[-1][column_index] = value
    lines += [
        [*line[:4], "A COPY", *line[5:9], "Elsewhere"]
        for line in rng.choices(lines, k=80) + [lines[5]] * 300
    ]
    rng.shuffle(lines)
    return [(3 * index - 50, *line[1:]) for index, line in enumerate(lines)]


def _generate_extract_lines(rng: random.Random, lines: list[tuple]) -> list[tuple]:
    def format_field(value: object) -> str:
        text = "" if value is None else str(value)
        return (
            '"' + text.replace('"', '""') + '"'
            if set(text) & set(',"\n') or rng.random() < 0.1
            else text
        )

    base_header = (
        "Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country"
    )
    reordered_header = 'Till,"CustomerID",country,invoice_id,invoicedate,stockcode,description,price,Price,quantity'
    layouts = [
        (base_header, [2, 3, 4, 5, 6, 7, 8, 9]),
        (reordered_header, [0, 8, 9, 2, 6, 3, 4, 7, 0, 5]),
        (
            base_header.replace("Price", "PRICE").replace(",Country", ", Country"),
            [2, 3, 4, 5, 6, 7, 8, 9],
        ),
        ('Invoice,"StockCode', [2, 3]),
        (None, [2]),
    ]
    edge_cases = [
        None,
        "",
        " ",
        ",,,,,,,",
        '"","","","","","","",""',
        "1,2,3",
        '1,P,"OPEN,1,2011-12-01,1,1,X',
    ]
    edge_cases += [
        '1,P,6" NAIL,1,2011-12-01,1,1,X',
        '1,P,"A"B,1,2011-12-01,1,1,X',
        "1,P,D,1,2011-12-01,1,1,X,",
        base_header,
    ]
    edge_cases += [
        '8,P,"TWO\nLINES",1,2011-12-01,1,502,X',
        "\x1e8,P,50%25 OFF,1,2011-12-01,1,503,X",
    ]
    edge_cases += [
        f"9,P,D,{n},2011-12-02,1,500,X"
        for n in ("dozen", "12.0", "1.2e1", '"1,200"', "1.5", " 7 ", "1e15")
    ]
    edge_cases += [
        f"9,P,D,1,2011-12-03T08:00:00,{p},501.0,X"
        for p in ("£2.95", "n/a", "NaN", "1e999", "+3.", ".5", "1d")
    ]
    edge_cases += [
        f"9,P,D,1,{t},1,2,X"
        for t in ("2011-02-30", "2011-12-01 24:00:00", "2011-12-1", "2011-12-01 08:00")
    ]
    rows = []
    for file_id, (header, column_indices) in enumerate(layouts + layouts[:2], start=-1):
        sampled = [list(line) for line in rng.sample(lines, 40)]
        for line in sampled[::2]:
            line[rng.choice([2, 3])] = f"NEW{rng.randrange(3)}"
        csv_lines = [
            header,
            *(
                ",".join(format_field(line[i]) for i in column_indices)
                for line in sampled
            ),
            *edge_cases,
        ]
        rows += [
            (file_id, 1 + file_id + index * (1 + abs(file_id)), text)
            for index, text in enumerate(csv_lines)
        ]
    rows += [(50, line_no, text) for file_id, line_no, text in rows if file_id == 0] + [
        (51, 1, base_header)
    ]
    rng.shuffle(rows)
    return rows


def _generate_score_requests(rng: random.Random) -> list[tuple]:
    rows = []
    for request_id in range(150):
        customer_id = rng.choice(
            ["1"] * 10
            + [None, "", " 2", "new", "newer"]
            + [str(n) for n in range(2, 30)]
        )
        values = [rng.choice([0, 2, 500]), *rng.choices([1.0, 89.5, 90.0, 5000.0], k=3)]
        values += rng.choices([0.01, 33.335, 50_000.0], k=3)
        for _ in range(rng.choice([0, 0, 1, 5])):
            values[rng.randrange(7)] = None
        if rng.random() < 0.15:
            values[rng.randrange(1, 7)] = rng.choice([NAN, -1.0, 0.0, 1e9, INF])
        rows.append(
            (request_id, datetime(2011, 1, rng.randint(1, 5)), customer_id, *values)
        )
    return rows + rows[:20]


def _generate_campaign_contacts(rng: random.Random) -> list[tuple]:
    rows = [
        (
            f"WAVE_{rng.randrange(3)}",
            str(rng.choice([1] * 30 + list(range(100)))),
            date(2011, 1, 1),
            rng.choice(["email", "sms", "unknown", None]),
            "UPSELL",
            rng.choice(["Gift", None]),
            rng.choice([0.05, 0.1, 0.2, 0.2, 1.5, NAN, None]),
            rng.choice([0, 0, 1, 2, None]),
            rng.choice([0.05, 0.125, NAN, INF, None]),
        )
        for _ in range(400)
    ]
    return rows + rows[:40]


def _generate_campaign_scenarios(rng: random.Random) -> list[tuple]:
    return [
        (
            scenario_id,
            rng.choice([*SEGMENTS, "dormant", None]),
            None,
            rng.choice([None, -1, 0, 1, 2, 5, 2**62]),
            rng.choice(["sms", "direct_mail", "SMS", None]),
            rng.choice([0.5, 0.3, 0.1, 0.0, 1.0, NAN, None]),
            rng.choice([45.005, 120.0, -5.0, INF, None]),
            rng.choice([0.15, 0.125, 1.0, None]),
            rng.choice([0.0, 99.995, -3.0, None]),
        )
        for scenario_id in range(80)
    ]
