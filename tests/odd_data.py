"""Generate a small edge-case dataset. All names and corrupted lines are synthetic.

Each column is sampled from a small pool of edge-case values, so that ties, duplicates and nulls
occur in every combination.
"""

import random
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tallyhouse.sources import feeds
from tests.helpers import format_csv_line

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_LINE_COLUMNS = {"line_no": "bigint", "line_text": "string"}
_COLUMNS = {
    **{feed.table: feed.columns for feed in feeds.FEEDS},
    "extract_lines": {"feed": "string", "file_name": "string", **_LINE_COLUMNS},
    "sales_drop_lines": {
        "file_name": "string",
        "arrived_at": "timestamp_ntz",
        **_LINE_COLUMNS,
    },
}

_IDS = [None, -1, 0, 2**40, *range(1, 25)]
_CUSTOMER_NUMBERS = [None, "", " ", "ERP", "erp_", "_ERPC1", "ERP C2"] + [
    template.format(number)
    for number in range(12)
    for template in ("C{}", " c_{} ", "ERPC{}", "ERP_C{}")
]
_NAMES = [
    None,
    "",
    "  ",
    "Ana",
    " Ana",
    "ana",
    "Zoë",
    "東京",
    "𝒜na",
    "ｚ",
    'A "B"',
    "NULL",
    "a\\",
    "x" * 50,
]
_GENDERS = [None, " ", "F", "m", " Female", "MALE ", "X"]
_DATES = [
    None,
    date(1899, 12, 31),
    date(1900, 1, 1),
    date(1984, 2, 29),
    date(2004, 3, 1),
    date(2024, 7, 1),
    date(2024, 12, 31),
    date(2025, 1, 1),
]
_TIMESTAMPS = [
    None,
    datetime(2023, 1, 1),
    datetime(2023, 12, 31),
    datetime(2024, 1, 1),
    datetime(2024, 1, 1, 23, 59, 59, 997000),
    datetime(2024, 2, 29, 12),
    datetime(2024, 9, 29, 2, 30),
]
_INT_DATES = [
    *(
        None,
        0,
        -20240101,
        2024011,
        20230229,
        21000229,
        20241301,
        20240100,
        20240431,
        120240101,
    ),
    *(
        20140228,
        20140301,
        20221231,
        20231231,
        20240101,
        20240131,
        20240229,
        20240301,
        20240302,
    ),
    *(20240630, 20240701, 20240731, 20240929, 20241230, 20241231, 20250101, 20340228),
]
_VALUES = {
    "cst_id": _IDS,
    "cst_key": _CUSTOMER_NUMBERS,
    "cst_firstname": _NAMES,
    "cst_lastname": _NAMES,
    "cst_marital_status": [None, "", "M", " s", "D"],
    "cst_gndr": _GENDERS,
    "cst_create_date": _DATES[::3],
    "prd_id": _IDS[:6],
    "prd_key": [None, "", "P1", "A:", ":P2", "a : p3 ", "A:B:P4"]
    + [f"{c}:P{n}" for c in "ABX" for n in range(9)],
    "prd_nm": _NAMES,
    "prd_cost": [None, 0, -4, 3, 700],
    "prd_line": [None, " ", "B", "p ", "L", "X"],
    "prd_start_dt": _TIMESTAMPS,
    "prd_end_dt": _TIMESTAMPS,
    "sls_ord_num": [
        None,
        "",
        "  ",
        " o1 ",
        "O",
        "O" + "9" * 19,
        *(f"O{number * 3 // 2}" for number in range(30)),
    ],
    "sls_prd_key": [
        None,
        " ",
        " p1",
        "B:P4",
        *(f"P{number}" for number in (1, 2, 3, 4, 5, 6, 99)),
    ],
    "sls_cust_id": [*_IDS, 99, *[1] * 12],
    "sls_order_dt": _INT_DATES,
    "sls_ship_dt": [*_INT_DATES, None, None],
    "sls_due_dt": _INT_DATES,
    "sls_sales": [None, 0, -5, 1, 6, 20, 30, 2**31 - 1],
    "sls_quantity": [None, 0, -1, 1, 2, 3, 8, 99_999],
    "sls_price": [None, 0, -3, 3, 10, 15, 1000, 99_999],
    "cid": _CUSTOMER_NUMBERS,
    "bdate": _DATES,
    "gen": _GENDERS,
    "cntry": [None, " ", "fr", "FRANCE ", "JP", "Türkiye", "brazil", "Unknown", "Peru"],
    "id": [None, "", "A", " a", "B"],
    "cat": [None, " ", "Audio", "Garden ", "Zoo"],
    "subcat": [None, "Tents", "tents"],
    "maintenance": [None, "y", "No ", "tbd"],
}
_BAD_FIELDS = [
    "1.5",
    "x",
    " ",
    "2020",
    "2147483648",
    "9" * 20,
    "2024-02-30",
    "2024-01-01T00:00:00",
    "y" * 51,
    '"a,b"',
]
_FILE_NAMES = ["a.csv", "007", "b c+d%41.csv", "é=1:#.csv", "_hidden.csv.gz"]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate rows for all eight tables, keyed by table name."""
    rng = random.Random(seed)

    def generate_rows(feed: feeds.Feed, count: int) -> list[tuple]:
        sampled_rows = [
            tuple(rng.choice(_VALUES[name]) for name in feed.columns)
            for _ in range(count)
        ]
        return sampled_rows + sampled_rows[: count // 10]

    def generate_csv_lines(
        records: list[tuple], num_corrupted: int
    ) -> list[tuple[int, str]]:
        lines = [format_csv_line(row) for row in records] + ["", "  "]
        for row in records[:num_corrupted]:
            position = rng.randrange(len(row))
            lines.append(
                format_csv_line(
                    (*row[:position], rng.choice(_BAD_FIELDS), *row[position + 1 :])
                )
            )
        rng.shuffle(lines)
        header = rng.choice(
            ["\ufeff" + ",".join(feeds.SALES.columns), "ID; Name", "", lines[0]]
        )
        line_ending = rng.choice(["", "\r"])
        return [
            (line_no, line + line_ending)
            for line_no, line in enumerate([header, *lines], start=1)
        ]

    row_counts = {feeds.SALES: 900, feeds.CATEGORIES: 8}
    tables = {
        feed.table: generate_rows(feed, row_counts.get(feed, 50))
        for feed in feeds.FEEDS
    }
    tables["extract_lines"] = [
        ("other", "o.csv", 1, "a"),
        ("other", "o.csv", 2, "b"),
    ] + [
        (feed.name, name, *line)
        for feed in feeds.FEEDS
        for name in _FILE_NAMES
        for line in generate_csv_lines(
            rng.sample(tables[feed.table], 6) + generate_rows(feed, 6),
            num_corrupted=rng.choice([0, 3, 10]),
        )
    ]

    sales_files = {
        name: generate_csv_lines(generate_rows(feeds.SALES, 12), num_corrupted=4)
        for name in _FILE_NAMES
    }
    sales_files["again.csv"] = sales_files["a.csv"]
    sales_files["header only.csv"] = [(1, "header")]
    sales_files["broken.csv"] = generate_csv_lines(
        generate_rows(feeds.SALES, 30), num_corrupted=30
    )
    arrival_times = [
        datetime(2025, 1, 2, 23, 59),
        datetime(2025, 1, 8),
        datetime(2025, 1, 8),
        datetime(2025, 1, 9),
    ]
    tables["sales_drop_lines"] = [
        (name, arrival_times[index % 4], *line)
        for index, (name, lines) in enumerate(sales_files.items())
        for line in lines
    ]
    return tables


def write_folder(output_dir: Path, tables: dict[str, list[tuple]]) -> None:
    """Write one Parquet file per table. Tables missing from `tables` are written empty."""
    for table, columns in _COLUMNS.items():
        schema = pa.schema(
            {name: _ARROW_TYPES[data_type] for name, data_type in columns.items()}
        )
        records = [
            dict(zip(columns, row, strict=True)) for row in tables.get(table, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{table}.parquet"
        )
