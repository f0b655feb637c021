"""Entity resolution for books that appear under multiple ISBNs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, concat, explode, lit, when

from snapwake.booktrade.match_features import enrich_pairs, build_match_features
from snapwake.booktrade.tables import (
    CATALOG_LAYOUT,
    load_book_pairs,
    load_catalogs,
    load_table,
)
from snapwake.changes import NEW, OLD
from snapwake.functions.columns import select_struct_fields
from snapwake.functions.text import ascii_lower
from snapwake.models.logistic import fit_logistic
from snapwake.operators.cells import find_rekeyed_pairs
from snapwake.operators.diff import deleted_rows, inserted_rows
from snapwake.operators.graphs import (
    connected_components,
    resolve_chains,
    build_equality_edges,
)
from snapwake.operators.keys import all_not_null, get_latest_rows
from snapwake.operators.similarity import find_similar_labels
from snapwake.operators.skew import lookup
from snapwake.sources.scratch import materialize

WORK_KEY_COLUMNS = ("title", "author")
MIN_LABEL_SIMILARITY = 0.7

# Reviewed pairs queued on or after this date are held out for model evaluation.
HOLDOUT_START_DATE = date(2025, 3, 12)


def rekeyed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of deleted and inserted books that match one-to-one on title and author."""
    return find_rekeyed_pairs(
        load_book_pairs(spark, data_dir), WORK_KEY_COLUMNS
    ).select(
        col("old.isbn_10").alias("old_isbn"),
        col("new.isbn_10").alias("new_isbn"),
        *WORK_KEY_COLUMNS,
        (
            select_struct_fields(OLD, CATALOG_LAYOUT.tracked)
            != select_struct_fields(NEW, CATALOG_LAYOUT.tracked)
        ).alias("tracked_changed"),
    )


def fuzzy_rekey_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match deleted books to inserted books on title and author.

    Each side is deduplicated by label, keeping the smallest ISBN.
    """
    old_df, new_df = load_catalogs(spark, data_dir)
    label = ascii_lower(concat("title", lit(" "), "author")).alias("label")
    deleted_df, inserted_df = (
        diff_fn(old_df, new_df, CATALOG_LAYOUT.framed())
        .filter(all_not_null(["isbn_10", *WORK_KEY_COLUMNS]))
        .groupBy(label)
        .agg(F.min("isbn_10").alias("isbn"))
        for diff_fn in (deleted_rows, inserted_rows)
    )
    return find_similar_labels(deleted_df, inserted_df, MIN_LABEL_SIMILARITY).select(
        col("left.label").alias("old_label"),
        col("right.label").alias("new_label"),
        col("left.isbn").alias("old_isbn"),
        col("right.isbn").alias("new_isbn"),
        "similarity",
    )


def isbn_successors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each retired ISBN to its final successor, using the latest notice at each hop.

    `status` is 'listed' if the final ISBN is in the new catalog, 'unlisted' if not, or 'cycle'.
    """
    notices_df = load_table(spark, data_dir, "isbn_replacements").filter(
        "old_isbn != new_isbn"
    )
    latest_notices_df = get_latest_rows(
        notices_df, ["old_isbn"], ["issued_on", "notice_id"]
    )
    chains_df = resolve_chains(
        latest_notices_df.select("old_isbn", "new_isbn").toDF("node", "successor")
    )
    listed_df = load_table(spark, data_dir, "catalog_new").select(
        col("isbn_10").alias("last"), lit("listed").alias("status")
    )
    fallback_status = when(col("last").isNull(), "cycle").otherwise("unlisted")
    return lookup(chains_df, listed_df.distinct(), ["last"]).select(
        col("node").alias("old_isbn"),
        col("last").alias("final_isbn"),
        col("hops").cast("int"),
        coalesce("status", fallback_status).alias("status"),
    )


def book_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group ISBNs connected by replacement notices or a shared title and author.

    Each connected component is identified by its smallest ISBN.
    """
    books_df = DataFrame.union(*load_catalogs(spark, data_dir))
    notices_df = load_table(spark, data_dir, "isbn_replacements").select(
        "old_isbn", "new_isbn"
    )
    matchable_books_df = books_df.filter((col("title") != "") & (col("author") != ""))
    edges_df = build_equality_edges(
        matchable_books_df, "isbn_10", WORK_KEY_COLUMNS
    ).union(notices_df)
    isbns_df = books_df.select("isbn_10").union(
        notices_df.select(explode(array(*notices_df.columns)))
    )
    components_df = connected_components(isbns_df.toDF("node"), edges_df)
    return components_df.select("node", "smallest", "size").toDF(
        "isbn_10", "group_isbn", "group_size"
    )


def rekey_match_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a logistic regression match model on manually reviewed ISBN pairs and score all pairs.

    `split` is 'train', 'test' (reviewed but held out) or 'open' (awaiting review).
    """
    split = (
        when(col("same_book").isNull(), "open")
        .when(col("queued_on") < HOLDOUT_START_DATE, "train")
        .otherwise("test")
    )
    enriched_df = enrich_pairs(
        load_table(spark, data_dir, "match_reviews"), *load_catalogs(spark, data_dir)
    )
    feature_exprs = build_match_features()
    features_df = enriched_df.withColumns({"split": split, **feature_exprs})
    pairs_df = materialize(
        features_df.select("review_id", "split", "same_book", *feature_exprs), "pairs"
    ).rows

    feature_columns = {name: col(name) for name in feature_exprs}
    model = fit_logistic(
        pairs_df.filter("split = 'train'"), feature_columns, col("same_book")
    )
    scored_df = pairs_df.select(
        "review_id", "split", model.probability(feature_columns).alias("score")
    )
    return scored_df.withColumn("predicted", col("score") >= 0.5)
