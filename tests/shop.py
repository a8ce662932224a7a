"""Builders for small shop test tables. All values, including malformed payloads, are synthetic."""

import json
import random
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tillroll.sources.tables import (
    CHANGES,
    FEED,
    KEYED_VALUES,
    PRODUCT_COSTS,
    SHOP_TABLES,
    TEXT_LINES,
    TRANSACTIONS,
    Table,
)

NEW_YEAR = datetime(2025, 1, 1)

# The last two names sort differently by code point than by UTF-16 code unit.
EDGE_CASE_NAMES = [
    "",
    " ",
    "Lamp ",
    "lamp",
    'a,"b"',
    "in\\out\\",
    "two\nlines",
    "\ufb01n",
    "\U0001f642",
]
EDGE_CASE_DATES = [
    *(
        "",
        "n/a",
        "2023-02-30",
        "2023-13-01",
        "0000-01-01",
        "15/03/2023",
        "20230315",
        "2023",
    ),
    *(
        "2023-3-15",
        "2023-03-15 ",
        "2023-03-5T",
        "2023-03-15\n",
        "2023-03-15T10:00",
        "+2023-3-15",
    ),
]
MALFORMED_PAYLOADS = [
    *(None, "", " ", "null", "5", '"text"', "no json", '{"price": 1', '[{"price": 1}]'),
    *(
        '{"price": 1} tail',
        '{"price": 1}{"price": 2}',
        '{"price": 1},{"price": 2}',
        "{'price': 1}",
    ),
    *(
        '{"price": 1}]}',
        '{"price": "1.5"}',
        '{"price": ""}',
        '{"price": "NaN"}',
        '{"price": NaN}',
    ),
    *('{"price": true}', '{"price": [1]}', '{"quantity": "two"}', '{"quantity": "2"}'),
    *('{"quantity": 1.5}', '{"quantity": 2.0}', '{"quantity": 9223372036854775808}'),
]


class Sale(NamedTuple):
    """A transaction row with defaults, so tests only need to set the relevant fields."""

    transaction_id: int | None = 1
    customer_id: str | None = "CUST0001"
    product: str | None = "Lamp"
    category: str | None = "Lighting"
    price: float | None = 10.0
    quantity: int | None = 1
    date: str | None = "2023-03-15"


def message(record_id: int, sale: Sale, received_at: datetime = NEW_YEAR) -> tuple:
    """Build a feed row with the sale serialized as its JSON payload."""
    fields = sale._asdict()
    return record_id, received_at, fields.pop("transaction_id"), json.dumps(fields)


def make_change_row(
    change_id: int, hour: int, sale: Sale, cancelled: bool = False
) -> tuple:
    """Build a CDC row that updates a transaction to the given sale, or cancels it."""
    return change_id, NEW_YEAR + timedelta(hours=hour), cancelled, *sale


def _to_arrow_table(table: Table, rows: Sequence[tuple]) -> pa.Table:
    records = [dict(zip(table.columns, row)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(table.schema))


def create_df(
    spark: SparkSession, rows: Sequence[tuple], table: Table = TRANSACTIONS
) -> DataFrame:
    """Create a DataFrame from the rows using the table's schema."""
    return spark.createDataFrame(_to_arrow_table(table, rows), table.schema)


def append_parquet_file(
    table_dir: str | Path, rows: Sequence[tuple], table: Table = TRANSACTIONS
) -> str:
    """Add one Parquet file to a table directory and return the directory path."""
    table_dir = Path(table_dir)
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _to_arrow_table(table, rows),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )
    return str(table_dir)


def write_tables(
    data_dir: Path, rows_by_table: Mapping[str, Sequence[tuple]], files: int = 1
) -> str:
    """Write all shop tables as Parquet. Tables missing from `rows_by_table` are written empty."""
    for table in SHOP_TABLES:
        for part in range(files):
            append_parquet_file(
                table.path(str(data_dir)),
                rows_by_table.get(table.name, [])[part::files],
                table,
            )
    return str(data_dir)


def make_null_tables() -> dict[str, list[tuple]]:
    """Build tables in which every nullable column is null."""
    null_sale = Sale(*[None] * len(Sale._fields))
    return {
        TRANSACTIONS.name: [null_sale, null_sale],
        FEED.name: [(1, NEW_YEAR, None, None), (2, NEW_YEAR, None, "{}")],
        CHANGES.name: [make_change_row(1, 0, null_sale._replace(transaction_id=1))],
        TEXT_LINES.name: [(1, "a.txt", None)],
        KEYED_VALUES.name: [(None, None)],
    }


def _make_edge_case_sale(rng: random.Random, num_ids: int) -> Sale:
    """Generate a sale with skewed fields, each taking its hot value a third of the time."""

    def sample_value(hot_value, typical_value, edge_cases):
        return rng.choices(
            [hot_value, typical_value, rng.choice([None, *edge_cases])], [4, 6, 2]
        )[0]

    day = date(2021, 11, 1) + timedelta(days=rng.randrange(40) * 29)
    return Sale(
        sample_value(2**40, rng.randrange(num_ids), [-1]),
        sample_value(
            "CUST0007",
            f"CUST{rng.randrange(60):04d}",
            ["", "cust0007", "CUST1", "CUST0001\n"],
        ),
        sample_value("Lamp", f"Item {rng.randrange(12)}", EDGE_CASE_NAMES),
        sample_value(
            "Electronics",
            rng.choice(["Toys", "Music, Audio"]),
            ["", "electronics", "Toys "],
        ),
        sample_value(
            100.0,
            rng.randrange(1, 90_000) / 100,
            [0.0, -0.01, -700.0, 99.99, 500.0, 5000.0],
        ),
        sample_value(1, rng.randint(1, 5), [0, -2, 6, 60]),
        sample_value("2024-02-29", day.isoformat(), EDGE_CASE_DATES),
    )


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Build tables with nulls, duplicates, ties, hot keys, boundary values and malformed text."""
    rng = random.Random(7)
    sales = [_make_edge_case_sale(rng, 700) for _ in range(900)]
    # Summed as doubles, these slightly exceed 5000 and 10000 due to rounding error.
    sales += [
        Sale(n, "CUST5000", price=price) for n, price in enumerate([0.1, 4999.8, 0.1])
    ]
    sales += [
        Sale(n, "CUST9999", price=price) for n, price in enumerate([0.2, 9999.6, 0.2])
    ]
    sales += [Sale(9, "CUST0404", "Unpriced", "Unpriced", None), *sales[:30]]

    def sample_timestamp() -> datetime:
        return NEW_YEAR + timedelta(hours=rng.randrange(40) * 23)

    feed_sales = [_make_edge_case_sale(rng, 1400) for _ in range(300)]
    feed = [
        message(n, sale, sample_timestamp())
        for n, sale in enumerate(feed_sales + feed_sales[:40] + sales[:20])
    ]
    edge_case_payloads = [
        *MALFORMED_PAYLOADS,
        "{}",
        ' {"price":12,"x":{"y":[]}} ',
        '{"price": 12.0}',
    ]
    feed += [
        (1000 + n, sample_timestamp(), 5000, payload)
        for n, payload in enumerate(edge_case_payloads)
    ]

    updated_sales = (
        _make_edge_case_sale(rng, 1)._replace(transaction_id=n % 60 * 14)
        for n in range(200)
    )
    changes = [
        make_change_row(n, rng.randrange(4), s, rng.random() < 0.3)
        for n, s in enumerate(updated_sales)
    ]
    changes += [make_change_row(500, 0, Sale(2**40)), *changes[:10]]

    tokens = ["The", "the,", "...", ".a.b,", '"Said:', "ÉTÉ", "e\u0301te\u0301", "ДА"]
    tokens += [*EDGE_CASE_NAMES[7:], *(f"w{n}" for n in range(20))]
    separators = [" ", "  ", "\t", "\u00a0", "\u2003", "\u3000", "\u0085", "\u2028"]
    lines = [None, "", " \t"] + [
        "".join(
            rng.choice(separators) + rng.choice(tokens)
            for _ in range(rng.randrange(30))
        )
        for _ in range(60)
    ]
    values = [None, -1, 7, 100, 2**40]
    pairs = [
        (rng.choice([None, "", "A", "a", "A "]), rng.choice(values)) for _ in range(200)
    ]
    pairs += [("void", None), *[("huge", 2**62)] * 9, *[("tiny", -(2**62))] * 9]
    return {
        TRANSACTIONS.name: sales,
        PRODUCT_COSTS.name: [
            ("Lamp", 100),
            ("Item 1", 400),
            ("", 3),
            ("Never sold", 5),
        ],
        FEED.name: feed,
        CHANGES.name: changes,
        TEXT_LINES.name: [
            (n, f"{n % 7 // 3}.txt", line) for n, line in enumerate(lines)
        ],
        KEYED_VALUES.name: pairs,
    }
