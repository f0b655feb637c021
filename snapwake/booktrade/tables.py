"""Schemas, column layouts and loaders for the book trade tables."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import length, lpad, translate, when

from snapwake.config import CsvFormat, Feed, FeedPaths
from snapwake.functions.text import empty_to_null
from snapwake.layout import HashMode, Layout
from snapwake.operators.keys import pair_unambiguous_rows
from snapwake.operators.patches import PatchFormat
from snapwake.operators.series import ExtractSeries
from snapwake.sources.scratch import new_output_path

FEEDS_FOLDER = Path(__file__).with_name("feeds")

_BOOK_SCHEMA = """isbn_10 string, title string, author string, publisher string, price string,
    qty_in_stock string"""

SCHEMAS = {
    # Full extracts of the catalog on two consecutive days.
    "catalog_old": _BOOK_SCHEMA,
    "catalog_new": _BOOK_SCHEMA,
    # State from a legacy installation, hashed using LEGACY_CATALOG_LAYOUT.
    "legacy_state": """pcpisbn_10 string, pcptitle string, pcpauthor string, pcppublisher string,
        pcpprice string, pcpqty_in_stock string, currentkeyhash string, currentnonkeyhash string""",
    # The raw CSV lines of a second catalog feed.
    "catalog_lines": """file_id bigint, line_no bigint, extract_date date, has_header boolean,
        line_text string""",
    # Change records produced by an external system against catalog_old.
    "catalog_patches": f"patch_id bigint, changed_at timestamp, op_code string, {_BOOK_SCHEMA}",
    # Daily full extracts of all sellers' offers, and the delivery log of their source files.
    "offer_extracts": """load_seq bigint, delivery_id bigint, extract_date date, seller_id bigint,
        sku string, isbn_10 string, price string, qty_in_stock string, seller_note string""",
    "offer_deliveries": """delivery_id bigint, seller_id bigint, extract_date date,
        received_at timestamp, declared_rows bigint""",
    # Snapshots of a typed database table, with one row per edition and date.
    "edition_extracts": """edition_id bigint, extract_date date, isbn_10 string,
        list_price decimal(10,2), page_count int, weight_kg double, in_print boolean,
        subjects array<string>, trim_size struct<height_mm: int, width_mm: int>, blurb string,
        modified_at timestamp""",
    # Publishers' ISBN replacement notices, and manual review results for suspected replacements.
    "isbn_replacements": "notice_id bigint, old_isbn string, new_isbn string, issued_on date",
    "match_reviews": """review_id bigint, old_isbn string, new_isbn string, queued_on date,
        same_book boolean""",
    # The registry of feed configurations.
    "job_configs": """config_name string, column_headers boolean, current_table_path string,
        new_table_path string, output_csv_path_prefix string, columns_metadata
        array<struct<column_name: string, is_key: boolean, is_ignored: boolean>>""",
}

CATALOG_LAYOUT = Layout(
    columns=["isbn_10", "title", "author", "publisher", "price", "qty_in_stock"],
    keys=["isbn_10"],
    ignored=["title", "author"],
)
LEGACY_CATALOG_LAYOUT = Layout(
    CATALOG_LAYOUT.columns, keys=["isbn_10", "publisher"], ignored=["author"]
)
CATALOG_PATCH_FORMAT = PatchFormat(CATALOG_LAYOUT)
OFFERS_LAYOUT = Layout(
    columns=["seller_id", "sku", "isbn_10", "price", "qty_in_stock", "seller_note"],
    keys=["seller_id", "sku"],
    ignored=["isbn_10", "seller_note"],
)
SELLER_KEY_COLUMNS = ("seller_id",)
EDITION_CONTENT_LAYOUT = Layout(
    [
        "edition_id",
        "isbn_10",
        "list_price",
        "page_count",
        "in_print",
        "blurb",
        "modified_at",
    ],
    keys=["edition_id"],
    ignored=["modified_at"],
    hash_mode=HashMode.FRAMED,
)

# Titles and blurbs may contain line breaks.
TRADE_CSV_FORMAT = CsvFormat(multi_line=True)

_ISBN_LENGTH = 10


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table's Parquet file or directory."""
    return f"{data_dir}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table from Parquet using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def load_catalogs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Load the old and new catalogs."""
    return load_table(spark, data_dir, "catalog_old"), load_table(
        spark, data_dir, "catalog_new"
    )


def load_book_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the old and new row of every ISBN that is unambiguous in both catalogs."""
    return pair_unambiguous_rows(*load_catalogs(spark, data_dir), CATALOG_LAYOUT)


def load_offer_series(
    spark: SparkSession, data_dir: str, runs: Iterable[date] | None = None
) -> ExtractSeries:
    """Load the daily offer extracts, keeping the last loaded row per offer and day."""
    return ExtractSeries.of(
        load_table(spark, data_dir, "offer_extracts"), OFFERS_LAYOUT, "load_seq", runs
    )


def normalize_isbn(isbn: Column) -> Column:
    """Strip hyphens and spaces from an ISBN, uppercase the X, and restore leading zeros."""
    stripped = empty_to_null(translate(isbn, "x- ", "X"))
    return when(
        length(stripped) < _ISBN_LENGTH, lpad(stripped, _ISBN_LENGTH, "0")
    ).otherwise(stripped)


def job_folder(spark: SparkSession, work_dir: str | None) -> str:
    """Return a job's output folder: `work_dir` if given, otherwise a new output path."""
    return work_dir or new_output_path(spark, "booktrade")


def build_feed(folder: str, name: str, layout: Layout, **options) -> Feed:
    """Build a feed that stores all its files under `folder`."""
    return Feed(
        name, layout, FeedPaths.under(folder), **({"csv": TRADE_CSV_FORMAT} | options)
    )
