"""A small edge-case dataset. All values are synthetic, including the malformed lines.

A third of the sales and facts are duplicates of one row, and one file holds most of the input
lines, so the dataset exercises hot-key skew handling.
"""

from __future__ import annotations

import random
from datetime import timedelta
from pathlib import Path

from forecourt.schemas import DIMENSIONS, FACT_KEYS, ADDITIVE_MEASURES, HEADER_NAMES
from tests.support import MONDAY, make_sale, write_dataset

WATERMARK = "DT20240105"
HOT_KEY_COPIES = 4_000

# U+FFFD and the car emoji sort in opposite orders by code point and by UTF-16 code unit.
NAMES = [None, "", " ", "Acme", "ACME ", " acme", "Café", "Café", "�", "🚗"]
NAMES += ['a,"b"\\', "x" * 3000]
VALID_DATES = [
    f"DT{year}{month:02}{day:02}"
    for year in (2022, 2023, 2024)
    for month in (1, 2, 12)
    for day in (1, 5, 28)
]
EDGE_CASE_DATES = [
    "",
    "DT9",
    "DT10",
    "DT20230229",
    "DT20240229",
    "DT00000101",
    "dt20240101",
]
EDGE_CASE_DATES += [
    "DT20240101\n",
    f"{WATERMARK} ",
    "DT２０２４０１０１",
    "DT' OR '1'='1",
    "�",
    "🚗",
]
MODELS = [None, "", "-", "-1", "Van", "Van-", "Van-1", "Van-2", "van-1", "Van–3"]
MODELS += ["Bus-1-EV", "Bus-2", "Cab-9"]
NUMBERS = [
    "12",
    " 12 ",
    "+12",
    "-0.9",
    "007",
    "12.7",
    "",
    str(2**63 - 1),
    str(-(2**63)),
]
BAD_NUMBERS = [
    "12x",
    "1e3",
    "12.",
    ".5",
    " ",
    "1 2",
    "١٢",
    "\t12",
    "9223372036854775808",
    "--1",
]


def write_edge_case_dataset(folder: Path) -> str:
    draw = random.Random(7)
    sales = [_generate_sale(draw) for _ in range(2 * HOT_KEY_COPIES)]
    sales += [make_sale(branch_id="B-hot", dealer_id="D-hot")] * HOT_KEY_COPIES
    sales += [make_sale(branch_id="B-hot", dealer_id="D-hot", revenue=101)]
    dated_sales = [row for row in sales if row["date_id"] is not None]
    bronze = [
        row for row in dated_sales if row["date_id"] < "DT2023" or draw.random() < 0.9
    ]
    bronze += [
        row | {"loaded_at": MONDAY + timedelta(days=draw.choice([7, 14]))}
        for row in dated_sales
        if row["date_id"].startswith("DT2024") and draw.random() < 0.7
    ]
    dimensions = {d: _generate_dimension(draw, d, sales) for d in DIMENSIONS}
    return write_dataset(
        folder,
        car_sales_csv=_generate_deliveries(draw, sales),
        car_sales_source=sales,
        load_watermark=[(None,), ("DT2023",), (WATERMARK,)],
        car_sales_bronze=bronze,
        stored_fact=_generate_facts(draw, sales, dimensions),
        **{f"stored_{d.table}": rows for d, rows in dimensions.items()},
    )


def _generate_sale(draw: random.Random) -> dict:
    def generate_member(prefix: str, cardinality: int) -> tuple:
        index = draw.randrange(cardinality)
        member_id = (
            draw.choice([None, "", f"{prefix}1 "]) if index < 2 else f"{prefix}{index}"
        )
        if index % 5 == 0:
            return member_id, NAMES[(index // 5 + draw.randrange(2)) % len(NAMES)]
        return member_id, f"Name {index + (draw.randrange(2) if index % 20 < 5 else 0)}"

    branch_id, branch_name = generate_member("B", 70)
    dealer_id, dealer_name = generate_member("D", 60)
    return make_sale(
        branch_id=branch_id,
        branch_name=branch_name,
        dealer_id=dealer_id,
        dealer_name=dealer_name,
        model_id=draw.choice(MODELS),
        revenue=draw.choice(
            [None, 0, -50, 7, 2**40, *draw.sample(range(900, 1100), 9)]
        ),
        units_sold=draw.choice([None, 0, -1, 1, 1, 1, 1, 2, 3]),
        date_id=draw.choice([None, *EDGE_CASE_DATES, *VALID_DATES]),
        sale_day=draw.choice([None, 1, 5, 99, -3]),
        sale_month=draw.choice([None, 1, 2]),
        sale_year=draw.choice([None, 24, 2023, 2024]),
    )


def _generate_dimension(
    draw: random.Random, dimension, sales: list[dict]
) -> list[dict]:
    source_ids = sorted({row[dimension.id] for row in sales} - {None})
    hot_id = sales[-1][dimension.id]
    ids = [
        member_id
        for member_id in source_ids
        if member_id == hot_id or draw.random() < 0.85
    ] + ["gone"]
    if dimension.attribute:
        ids += [None, None, *draw.sample(ids, 3)]
    surrogate_keys = draw.sample([*range(-5, 200), *range(2**33, 2**33 + 50)], len(ids))
    attributes = ["Van", "Bus", "van", "", None] if dimension.name == "model" else NAMES
    return [
        {
            dimension.key: key,
            dimension.id: member_id,
            dimension.attribute: draw.choice(attributes),
        }
        for key, member_id in zip(surrogate_keys, ids, strict=True)
    ]


def _generate_facts(
    draw: random.Random, sales: list[dict], dimensions: dict
) -> list[dict]:
    key_lookup = {
        d: {row[d.id]: row[d.key] for row in rows} for d, rows in dimensions.items()
    }
    facts = []
    for row in sales:
        fact = {d.key: key_lookup[d].get(row[d.id]) for d in dimensions}
        fact |= {name: row[name] for name in ADDITIVE_MEASURES} | {
            "revenue_per_unit": 1.5
        }
        if draw.random() < 0.1:
            # The orphan key is just above the stored keys, so it could be assigned to a new member.
            invalid_value = draw.choice([None, 2**33 + draw.randrange(50, 999)])
            fact[draw.choice([*FACT_KEYS, "revenue"])] = invalid_value
        facts += [fact] * draw.choice([0, 1, 1, 1, 2])
    return facts


def _generate_deliveries(draw: random.Random, sales: list[dict]) -> list[tuple]:
    def format_field(value, always_quote: bool = False) -> str:
        text = "" if value is None else str(value).rstrip("\n")
        if always_quote or set(text) & set(',"'):
            return '"' + text.replace("\\", "\\\\").replace('"', '\\"') + '"'
        return text

    def format_csv(rows, columns=tuple(HEADER_NAMES), always_quote=False) -> list[str]:
        table = [[HEADER_NAMES.get(name, name) for name in columns]]
        table += [[row.get(name, "extra") for name in columns] for row in rows]
        return [
            ",".join(format_field(value, always_quote) for value in values)
            for values in table
        ]

    plain_lines = format_csv(sales[:30])
    valid_line = format_csv([make_sale()])[1]
    shuffled_columns = draw.sample([*HEADER_NAMES, "Note", "Note"], 13)
    bad_number_rows = [make_sale(revenue=text) for text in BAD_NUMBERS]
    malformed_lines = [
        valid_line + ",",
        valid_line[3:],
        f'"{valid_line}',
        valid_line + '"',
        f'"B"1{valid_line[2:]}',
    ]
    files = {
        "plain.csv": plain_lines,
        "copy with gaps.csv": ["", *plain_lines[:9], "", *plain_lines[9:]],
        "reordered lines.csv": [plain_lines[0], *reversed(plain_lines[1:])],
        "huge.csv": format_csv([make_sale(revenue=5)] * HOT_KEY_COPIES),
        "shuffled.csv": format_csv(map(_generate_sale, [draw] * 40), shuffled_columns),
        "quoted.csv": format_csv(map(_generate_sale, [draw] * 40), always_quote=True),
        "numbers.csv": format_csv(make_sale(revenue=text) for text in NUMBERS),
        "bad numbers.csv": format_csv(
            [make_sale(sale_day=2**31), make_sale(), *bad_number_rows]
        ),
        "bad layout.csv": [plain_lines[0], *malformed_lines, *plain_lines],
        "lacks column.csv": format_csv(sales[:3], tuple(HEADER_NAMES)[1:]),
        "column twice.csv": format_csv(sales[:3], (*HEADER_NAMES, "revenue")),
        "broken header.csv": [f'"{plain_lines[0]}', valid_line],
        "lower case header.csv": [plain_lines[0].lower()],
        "header only.csv": plain_lines[:1],
        "": ["", ""],
        "blank.csv": [""],
    }
    return [
        (file_name, 40 * index - 100, line)
        for file_name, lines in files.items()
        for index, line in enumerate(lines)
    ]
