"""Small book-trade tables sampled from a few edge-case values, so that collisions are frequent.

All data here, including the corrupted lines, is synthetic.
"""

from __future__ import annotations

import random
from collections.abc import Sequence
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from snapwake.booktrade.tables import SCHEMAS, table_path
from tests.support import md5_concat

EDGE_CASE_ISBNS = [
    None,
    "",
    "null",
    " ",
    "-",
    "12345678x",
    "012345678X",
    "0-1234-5678-X",
    "000000001\n",
]
TITLES = [None, "", "null", "Tide", "tide", " Tide "]
TITLES += ['A "B", C', "x\\", "a\r\nb", "\r", "😀#", "\ufeff!"]
AUTHORS = [None, "", "Ann Bell", "Bell, Ann", "Zoë\u2028", "\uffee", "\U0001f600"]
PUBLISHERS = [
    None,
    "",
    "null",
    "Café  Press",
    "cafe\u0301 press ",
    "CAFÉ PRESS",
    "Oak",
    "Oak\t",
]
PRICES = [
    None,
    "",
    "null",
    "$0.00",
    "$1.00",
    "$1.04",
    "$1.05",
    "$0.95",
    "$1.0",
    "1.00",
    "$1.00\n",
]
QUANTITIES = [
    None,
    "",
    "null",
    "0",
    "00",
    "7",
    "07",
    "007",
    "999999999",
    "9999999999",
    "٧",
    "7\n",
]
SKUS = [None, "", "null", "3", "23", "a", "A", "\uffee", "\U0001f600"]
SKUS += [f"s{n}" for n in range(14)]
HEADERS = [
    "ISBN-10,Title,Author,Publisher,Price,Qty in Stock",
    '\ufeff"ISBN-10",Title,Author,Publisher,Price,"Qty in Stock"',
    "Price,,Qty in Stock,Title,ISBN-10,Note,Publisher,Author,",
    "ISBN-10,Title,Title,Author,Price,Price,qty in stock",
    'ISBN-10,"Title,Author,Publisher,Price,Qty in Stock',
    "",
]
FIELDS = [
    "",
    '""',
    "null",
    " ",
    "1",
    "01",
    '"a,b"',
    '"q\\"q"',
    '"b\\\\"',
    "b\\",
    '" "',
    "é😀",
    "#",
]
MALFORMED_FIELDS = ['"', 'a"b', '"a"b', '"a""b"', ' "a"', '"a\\"']
COLUMN_NAMES = [
    None,
    "",
    " ",
    "a b",
    "A,B",
    "a_b",
    "é",
    "É",
    "KeyHash",
    "x\x0b(y)",
    "p.q=\xa0",
]
PATHS = [None, "", "/", "//", "a", "a/", "b"]

_START = datetime(2025, 3, 8, tzinfo=UTC)


def write_tables(
    output_dir: Path, rows_by_table: dict[str, list[tuple]], without: Sequence[str] = ()
) -> str:
    """Write the tables as Parquet, empty unless in `rows_by_table`, and return their directory."""
    for name in SCHEMAS.keys() - without:
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        records = [dict(zip(schema.names, row)) for row in rows_by_table.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, schema), table_path(str(output_dir), name)
        )
    return str(output_dir)


def generate_edge_case_rows(seed: int, runs: int) -> dict[str, list[tuple]]:
    """Generate rows for all tables, covering `runs` extract dates."""
    rng = random.Random(seed)
    days = sorted(
        date(2025, 3, 1) + timedelta(n) for n in rng.sample(range(runs * 2), runs)
    )
    isbns = EDGE_CASE_ISBNS + [f"{number:010d}" for number in range(150)]
    old_books = [_random_book(rng, isbns[:130]) for _ in range(120)] + [
        _random_book(rng, [None]) for _ in range(9)
    ]
    old_books += rng.sample(old_books, 15)
    new_books = [
        _mutate_book(rng, book, isbns) for book in old_books if rng.random() < 0.85
    ]
    offers, deliveries = _generate_offers(rng, days)
    return {
        "catalog_old": old_books,
        "catalog_new": new_books,
        "legacy_state": [
            _append_hashes(rng, _mutate_book(rng, book, isbns))
            for book in old_books * 2
        ],
        "catalog_lines": _generate_raw_lines(rng, days),
        "catalog_patches": _generate_patches(rng, old_books, isbns),
        "offer_extracts": offers,
        "offer_deliveries": deliveries,
        "edition_extracts": _generate_editions(rng, days),
        "isbn_replacements": [
            (
                n,
                rng.choice(isbns[:60]),
                rng.choice(isbns[:70]),
                rng.choice([None, *days[:2]]),
            )
            for n in range(70)
        ],
        "match_reviews": [
            (
                n,
                rng.choice(isbns),
                rng.choice(isbns),
                rng.choice(days),
                _random_flag(rng),
            )
            for n in range(60)
        ],
        "job_configs": [_random_config(rng, f"feed {n}") for n in range(60)],
    }


def _random_flag(rng: random.Random) -> bool | None:
    return rng.choice([None, False, True])


def _random_timestamp(rng: random.Random) -> datetime | None:
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 500_000, UTC)
    typical = _START + timedelta(minutes=rng.choice([0, 59, 60, 1439, 1440, 2000]))
    return rng.choices([typical, None, before_epoch], [10, 1, 1])[0]


def _random_book(rng: random.Random, isbns: list) -> tuple:
    return tuple(
        map(rng.choice, (isbns, TITLES, AUTHORS, PUBLISHERS, PRICES, QUANTITIES))
    )


def _mutate_book(rng: random.Random, book: tuple, isbns: list) -> tuple:
    if book[4] and book[5] and rng.random() < 0.1:
        return *book[:4], book[4] + book[5][0], book[5][1:]
    return _mix_rows(rng, book, _random_book(rng, isbns))


def _mix_rows(rng: random.Random, row: tuple, other: tuple) -> tuple:
    return tuple(b if rng.random() < 0.15 else a for a, b in zip(row, other))


def _append_hashes(rng: random.Random, book: tuple) -> tuple:
    hashes = (md5_concat(book[0], book[3]), md5_concat(book[1], book[4], book[5]))
    return *book, *(
        digest.upper() if rng.random() < 0.1 else digest for digest in hashes
    )


def _generate_raw_lines(rng: random.Random, days: list[date]) -> list[tuple]:
    rows = []
    for file_id, header in enumerate([*HEADERS, *HEADERS[:1], None, None, None, None]):
        day = days[-(file_id % 2)]
        for line_no in range(2 if file_id == len(HEADERS) else 1, 25):
            pool = FIELDS + MALFORMED_FIELDS if rng.random() < 0.2 else FIELDS
            text = ",".join(rng.choices(pool, k=rng.choice([1, 1, 3, 6, 6, 6, 9])))
            is_header = line_no == 1 and header is not None
            rows.append(
                (
                    file_id,
                    line_no,
                    day,
                    header is not None,
                    header if is_header else text,
                )
            )
    return rows


def _generate_patches(
    rng: random.Random, books: list[tuple], isbns: list
) -> list[tuple]:
    op_codes = ["I", "U", "U", "U", "D", "d", "", None]
    rows = [
        (
            n,
            _random_timestamp(rng),
            rng.choice(op_codes),
            *_mutate_book(rng, rng.choice(books), isbns),
        )
        for n in range(250)
    ]
    return rng.sample(rows + rows[:30], len(rows) + 30)


def _generate_offers(
    rng: random.Random, days: list[date]
) -> tuple[list[tuple], list[tuple]]:
    def random_values() -> tuple:
        return tuple(
            map(
                rng.choice,
                (EDGE_CASE_ISBNS, PRICES + ["$9999999.99"], QUANTITIES, TITLES),
            )
        )

    offers, deliveries, current = [], [], {}
    for day_index, day in enumerate(days):
        for seller in (1, 12, -5, 2**40, 7)[: 4 + (day_index > len(days) // 2)]:
            delivery_id = len(deliveries)
            sku_fraction = (
                rng.choice([0, 0.3, 0.6, 0.9, 0.9, 1]) if day_index != 2 else 0
            )
            skus = [
                sku
                for sku in SKUS + SKUS[3:6]
                if sku is None or rng.random() < sku_fraction
            ]
            for sku in skus:
                current[seller, sku] = _mix_rows(
                    rng, current.get((seller, sku), random_values()), random_values()
                )
                offers.append((delivery_id, day, seller, sku, *current[seller, sku]))
            midnight = datetime(day.year, day.month, day.day, tzinfo=UTC)
            received_at = midnight + timedelta(
                hours=rng.choice([-30, 1, 23.99, 24, 60])
            )
            declared_count = rng.choice([None, 0, 5, len(skus), len(skus), 99])
            logged_id = delivery_id if rng.random() < 0.9 else -delivery_id - 1
            sender = rng.choice([seller, seller, 3])
            deliveries.append((logged_id, sender, day, received_at, declared_count))
    rng.shuffle(offers)
    return [(load_seq, *offer) for load_seq, offer in enumerate(offers)], deliveries


def _generate_editions(rng: random.Random, days: list[date]) -> list[tuple]:
    sizes = [{"height_mm": h, "width_mm": w} for h in (None, 1) for w in (None, 2)]
    pools = (
        EDGE_CASE_ISBNS,
        [None, Decimal("1.10"), Decimal("11.00")],
        [None, 1, 11],
        [None, float("nan"), float("inf"), 0.0, -0.0, 0.5, 0.5000004, 0.500002],
        [None, False, True],
        [
            None,
            [],
            [None],
            ["a", None],
            [None, "a"],
            ["a", "b"],
            ["b", "a"],
            ["a", "a", "b"],
        ],
        [None, *sizes],
        TITLES + ['long, "quoted"\n' * 2000],
    )
    rows = []
    for edition in range(120):
        values = (*map(rng.choice, pools), _random_timestamp(rng))
        for day in sorted({days[0], days[len(days) // 2], days[-1]}):
            values = _mix_rows(
                rng, values, (*map(rng.choice, pools), _random_timestamp(rng))
            )
            if rng.random() < 0.9:
                rows.append((edition, day, *values))
    return rows


def _random_config(rng: random.Random, name: str) -> tuple:
    def random_entry() -> dict | None:
        fields = {"is_key": _random_flag(rng), "is_ignored": _random_flag(rng)}
        return (
            None
            if rng.random() < 0.1
            else {"column_name": rng.choice(COLUMN_NAMES), **fields}
        )

    entries = (
        None
        if rng.random() < 0.1
        else [random_entry() for _ in range(rng.randrange(4))]
    )
    return (
        name,
        _random_flag(rng),
        *rng.choices(PATHS, [1, 1, 1, 1, 6, 3, 6], k=3),
        entries,
    )
