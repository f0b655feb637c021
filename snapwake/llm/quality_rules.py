"""Filtering documents by readable rules on their statistics, with built-in functions only.

Two fixed rules reject what is too short or too repetitive. A decision list, learnt from labelled
documents, judges the rest. Applying both is one projection without a shuffle.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    concat_ws,
    flatten,
    get,
    greatest,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from snapwake.llm.decision_lists import DecisionList, learn_decision_list
from snapwake.llm.frames import (
    WORD_PATTERN,
    sample_labels,
    let,
    text_or_empty,
    with_struct_fields,
)

_SYMBOLS = r"[#*$%&|<>]"
_REPEAT_NGRAM_SIZE = 3


def text_counts(text: Column | str) -> Column:
    """A struct of counts over a whole text, all 0 for a null or empty one.

    - `n_words` and `word_chars`: the words, and the code points in them;
    - `n_symbols`, `n_capitals` and `n_digits`: characters of `#*$%&|<>`, capitals, and 0 to 9;
    - `n_lines` and `n_dup_lines`: lines with a word, and those that equal an earlier line;
    - `n_repeat_words`: words within a run of three that occurs more than once.
    """
    text = text_or_empty(text)

    def characters(kind: str) -> Column:
        return length(text) - length(regexp_replace(text, f"{kind}+", ""))

    def counts(words: Column, lines: Column) -> Column:
        values = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": characters(_SYMBOLS),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_capitals": characters(r"\p{Lu}"),
            "n_digits": characters("[0-9]"),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in values.items())
        )

    all_words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    all_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(
        all_words, lambda words: let(all_lines, lambda lines: counts(words, lines))
    )


def _count_repeated_words(words: Column) -> Column:
    """Sorting a text's windows brings equal ones together, in n log n steps for any text."""

    def window(first: Column, place: Column) -> Column:
        others = (words[place + step] for step in range(1, _REPEAT_NGRAM_SIZE))
        return struct(
            concat_ws(" ", first, *others).alias("words"), place.alias("place")
        )

    def repeated_places(ordered: Column) -> Column:
        def has_twin(entry: Column, rank: Column) -> Column:
            before, after = (get(ordered, rank + step)["words"] for step in (-1, 1))
            return (entry["words"] == before) | (entry["words"] == after)

        return F.filter(ordered, has_twin)["place"]

    firsts = F.slice(words, 1, greatest(size(words) - (_REPEAT_NGRAM_SIZE - 1), lit(0)))
    places = let(sort_array(transform(firsts, window)), repeated_places)
    covered = transform(
        places, lambda place: sequence(place, place + (_REPEAT_NGRAM_SIZE - 1))
    )
    return size(array_distinct(flatten(covered)))


def rule_statistics() -> dict[str, Column]:
    """What rules may ask about, from the columns of `text_counts`."""

    def ratio(part: str, whole: str) -> Column:
        return col(part) / greatest(whole, lit(1))

    return {
        "symbols_per_word": ratio("n_symbols", "n_words"),
        "repeated_word_share": ratio("n_repeat_words", "n_words"),
        "repeated_line_share": ratio("n_dup_lines", "n_lines"),
        "capital_share": ratio("n_capitals", "word_chars"),
        "digit_share": ratio("n_digits", "word_chars"),
        "word_length": ratio("word_chars", "n_words"),
        "words_per_line": ratio("n_words", "n_lines"),
        "words": col("n_words").cast("double"),
    }


def learn_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_examples: int = 20_000,
    seed: int = 0,
) -> DecisionList:
    """Learn which documents to keep from `labels`, whose column `label` is 1 for good ones.

    At most `max_examples` labelled documents are used, chosen by a hash of `doc_id`, and only
    their statistics are collected. An id counts once. Null and contradictory labels are ignored,
    and without any label the rules keep everything.
    """
    sample = sample_labels(labels, label, max_examples, seed)
    labelled = docs.select("doc_id", "text").join(broadcast(sample), "doc_id")
    statistics = rule_statistics()
    examples = (
        with_struct_fields(labelled, text_counts("text"))
        .groupBy("doc_id", "good")
        .agg(F.min(array(*statistics.values())).alias("statistics"))
    )
    rows = sorted(examples.collect())
    matrix = np.array([row.statistics for row in rows]).reshape(-1, len(statistics))
    good = np.array([row.good for row in rows], bool)
    return learn_decision_list(dict(zip(statistics, matrix.T)), good)


def apply_quality_rules(
    docs: DataFrame,
    rules: DecisionList,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Every row of `docs` with the counts of its `text`, `base_failed`, `kept` and `rule`.

    `base_failed` marks texts with fewer than `min_words`, such as null and empty ones, or with more
    than `max_repeat_percent` repeated words. These are never kept. For the others `rule` is the
    learnt rule that decided, or null if none applied. Each row is judged by itself.
    """
    words = col("n_words")
    statistics = rule_statistics()
    failed = (words < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * words
    )
    return with_struct_fields(docs, text_counts("text")).withColumns(
        {
            "base_failed": failed,
            "kept": ~failed & rules.verdict(statistics),
            "rule": when(~failed, rules.reason(statistics)),
        }
    )
