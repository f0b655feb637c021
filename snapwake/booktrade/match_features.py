"""Features for predicting whether a deleted and an inserted ISBN refer to the same book."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_size,
    array_sort,
    arrays_overlap,
    bround,
    col,
    concat,
    count,
    explode,
    levenshtein,
    lit,
    regexp_replace,
    struct,
    substring,
    transform,
    when,
)

from snapwake.booktrade.tables import CATALOG_LAYOUT, normalize_isbn
from snapwake.changes import NEW, OLD
from snapwake.functions.text import empty_to_null, jaccard, trigrams, words
from snapwake.operators.skew import HotKeys, lookup, size_aware_lookup, pair_join
from snapwake.sources.scratch import materialize

# An entry is the group of rows that share an ISBN within the old or the new catalog.
_ENTRY_ID_COLUMN = "entry"
_ENTRY_ID_COLUMNS_BY_SIDE = {OLD: "old_entry", NEW: "new_entry"}

_MAX_EDIT_DISTANCE = 2


def enrich_pairs(
    pairs_df: DataFrame, old_df: DataFrame, new_df: DataFrame
) -> DataFrame:
    """Join catalog attributes onto each pair by `old_isbn` and `new_isbn`.

    Each ISBN's rows are aggregated into one struct, `old` or `new`, holding the maximum non-empty
    value per column. `same_label` is true if any old row matches any new row on title and author.
    """
    entry_id_columns = list(_ENTRY_ID_COLUMNS_BY_SIDE.values())
    pairs_df = pairs_df.withColumns(
        {
            _ENTRY_ID_COLUMNS_BY_SIDE[side]: _build_entry_id(side, f"{side}_isbn")
            for side in _ENTRY_ID_COLUMNS_BY_SIDE
        }
    )
    old_books_df, new_books_df = (
        catalog_df.select(
            _build_entry_id(side, "isbn_10").alias(_ENTRY_ID_COLUMN),
            *CATALOG_LAYOUT.values,
        )
        for side, catalog_df in ((OLD, old_df), (NEW, new_df))
    )
    entry_ids_df = pairs_df.select(
        explode(array(*entry_id_columns)).alias(_ENTRY_ID_COLUMN)
    ).distinct()
    books = materialize(
        size_aware_lookup(
            old_books_df.union(new_books_df), entry_ids_df, [_ENTRY_ID_COLUMN], "inner"
        ),
        "books",
    )

    agg_exprs = [
        F.max(empty_to_null(col(name))).alias(name) for name in CATALOG_LAYOUT.values
    ]
    aggregated_df = books.rows.groupBy(_ENTRY_ID_COLUMN).agg(
        struct(*agg_exprs, count("*").alias("row_count"))
    )
    joined_df = pairs_df
    for side, join_key in _ENTRY_ID_COLUMNS_BY_SIDE.items():
        joined_df = lookup(
            joined_df,
            aggregated_df.toDF(join_key, side),
            [join_key],
            hot=HotKeys.of(pairs_df, [join_key]),
        )
    enriched = materialize(joined_df, "described-pairs")

    label_matches_df = _find_pairs_with_shared_label(
        enriched.rows, books.rows
    ).withColumn("same_label", lit(True))
    hot_keys = HotKeys.of(enriched.rows, entry_id_columns, enriched.row_count)
    return lookup(enriched.rows, label_matches_df, entry_id_columns, hot=hot_keys).drop(
        *entry_id_columns
    )


def build_match_features() -> dict[str, Column]:
    """Return feature expressions for enriched pairs, keyed by name. Unknown inputs yield null."""
    old, new = col(OLD), col(NEW)
    title_tokens = [_tokenize_title(book["title"]) for book in (old, new)]
    normalized_titles = [array_join(tokens, " ") for tokens in title_tokens]
    author_tokens = [array_distinct(words(book["author"])) for book in (old, new)]

    # Require equal token counts: a typo changes a word, whereas a sequel adds one.
    same_token_count = array_size(title_tokens[0]) == array_size(title_tokens[1])
    same_title = same_token_count & (
        levenshtein(*normalized_titles, _MAX_EDIT_DISTANCE) >= 0
    )
    # Treats 'Ann Bell', 'Bell, Ann' and 'A. Bell' as the same author.
    same_author = arrays_overlap(*author_tokens) & (
        _extract_initials(author_tokens[0]) == _extract_initials(author_tokens[1])
    )
    return {
        "same_label": col("same_label"),
        "same_title": same_title,
        "same_author": same_author,
        "same_work": same_title & same_author,
        "other_title": ~same_title,
        "other_author": ~same_author,
        "title_likeness": bround(jaccard(*map(trigrams, normalized_titles)), 1),
        "same_isbn": normalize_isbn(col("old_isbn")) == normalize_isbn(col("new_isbn")),
        "same_publisher": words(old["publisher"]) == words(new["publisher"]),
        "same_price": old["price"] == new["price"],
        "same_stock": old["qty_in_stock"] == new["qty_in_stock"],
    }


def _build_entry_id(side: str, isbn_column: str) -> Column:
    return concat(lit(f"{side}:"), isbn_column)


def _find_pairs_with_shared_label(
    enriched_df: DataFrame, books_df: DataFrame
) -> DataFrame:
    """Return the distinct entry pairs that share a title and author.

    Labels from the entry with fewer rows are semi-joined against the larger entry. This avoids
    join fan-out when a placeholder ISBN appears on many books and in many pairs.
    """
    old_column, new_column = _ENTRY_ID_COLUMNS_BY_SIDE.values()
    old_is_smaller = col(OLD)["row_count"] <= col(NEW)["row_count"]
    candidates_df = enriched_df.filter(old_is_smaller.isNotNull()).select(
        old_column,
        new_column,
        when(old_is_smaller, col(old_column))
        .otherwise(col(new_column))
        .alias("smaller"),
        when(old_is_smaller, col(new_column))
        .otherwise(col(old_column))
        .alias("larger"),
    )
    matchable_books_df = books_df.dropna(subset=["title", "author"])
    labels_df = matchable_books_df.select(
        _ENTRY_ID_COLUMN, struct("title", "author")
    ).distinct()
    probe_df = pair_join(
        candidates_df.distinct(), labels_df.toDF("smaller", "label"), "smaller", "inner"
    )
    matched_df = probe_df.join(
        labels_df.toDF("larger", "label"), ["larger", "label"], "left_semi"
    )
    return matched_df.select(old_column, new_column).distinct()


def _tokenize_title(title: Column) -> Column:
    """Tokenize a title, dropping parenthesized notes as they describe the edition, not the work."""
    return words(regexp_replace(title, r"\([^()]*\)", " "))


def _extract_initials(name_tokens: Column) -> Column:
    return array_sort(
        array_distinct(transform(name_tokens, lambda token: substring(token, 1, 1)))
    )
