"""Jobs that run each operator with production settings on a directory of Parquet tables.

| Table           | Columns                                     |
|-----------------|---------------------------------------------|
| `documents`     | `doc_id`, `text`, `lang`, `source`          |
| `labels`        | `doc_id`, `quality` (1 for good, else 0)    |
| `pages`         | `page_id`, `url`, `html`                    |
| `conversations` | `conv_id`, `turn`, `role`, `text`           |
| `embeddings`    | `vec_id`, `embedding`                       |
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from snapwake.llm.extraction import extract_main_text
from snapwake.llm.frames import stored
from snapwake.llm.jaccard import JaccardJoin
from snapwake.llm.language import identify_language, extract_declared_language
from snapwake.llm.language_profiles import LanguageProfiles
from snapwake.llm.mixing import Mixture, cyclic_weights, sample_copy_counts
from snapwake.llm.packing import chunk_documents, assign_sequence_batches
from snapwake.llm.pseudo_likelihood import score_documents, train_masked_model
from snapwake.llm.quality_rules import apply_quality_rules, learn_quality_rules
from snapwake.llm.ranking import learn_from_labels, flag_top_fraction, rate_documents
from snapwake.llm.tokens import Vocabulary
from snapwake.llm.vector_search import VectorIndex, to_fixed_point

MIXTURE = Mixture(cyclic_weights([5, 2, 1]), budget=1.5, max_rate=2)

GOOD_QUALITY_THRESHOLD = 0.3
KEEP_FRACTION = 0.9

EMBEDDING_SCALE = 256
QUERY_STRIDE = 50
NUM_NEIGHBOURS = 5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the tokenizer for sequence packing from `tokenizer_dir` (default: `$TOKENIZER_DIR`)."""
    directory = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"])
    return Vocabulary.from_file(directory / "word_bpe_49k.json", end_id=1, by_word=True)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with its source's target and its sampled word count (`taken`)."""
    sampled_docs = sample_copy_counts(read_table(spark, data_dir, "documents"), MIXTURE)
    word_count = (col("size") * col("copies")).alias("taken")
    return sampled_docs.select(
        "doc_id", "size", "source_size", "target", word_count, "source", "copies"
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of every document (by `doc_id`) and every page (by `page_id`).

    Language profiles are trained on the documents. Pages are classified by main text, markup and
    URL, and documents by text, `lang` and `source`.
    """
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", "source"
    )
    pages = extract_main_text(read_table(spark, data_dir, "pages")).select(
        "page_id",
        "text",
        extract_declared_language("html").alias("lang"),
        col("url").alias("source"),
    )
    combined = docs.unionByName(stored(pages, "articles"), allowMissingColumns=True)
    predictions = identify_language(combined, LanguageProfiles.train(docs))
    return predictions.select("doc_id", "page_id", "language", "confidence", "kept")


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's packing assignment, with a checksum instead of its token ids."""
    chunks = chunk_documents(
        read_table(spark, data_dir, "documents"), load_vocabulary(tokenizer_dir)
    )
    checksum = crc32("ids").alias("ids_crc32")
    return assign_sequence_batches(
        chunks.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and whether it passes the base and learned quality rules."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    rules = learn_quality_rules(docs, read_table(spark, data_dir, "labels"))
    return apply_quality_rules(docs, rules).drop("text")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.select("page_id", "url", "text", "n_chars")


def duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its connected component of exact and near-duplicates."""
    return JaccardJoin(read_table(spark, data_dir, "documents")).components()


def pseudo_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's pseudo-likelihood under a masked model trained on the whole corpus."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return score_documents(docs, train_masked_model(docs)).drop("text")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact nearest neighbours of every 50th embedding among all embeddings."""
    vector = to_fixed_point("embedding", EMBEDDING_SCALE).alias("vector")
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", vector)
    queries = vectors.filter(col("vec_id") % QUERY_STRIDE == 0)
    return VectorIndex.build(vectors).search(queries, NUM_NEIGHBOURS)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the 20% `held_out` labels.

    `predicted` is the thresholded score, and `kept` flags the top 90% of documents.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    train_labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    scored_docs = rate_documents(docs, learn_from_labels(docs, train_labels)).drop(
        "text"
    )
    predicted = (col("score") >= GOOD_QUALITY_THRESHOLD).cast("int").alias("predicted")
    return flag_top_fraction(stored(scored_docs, "ratings"), KEEP_FRACTION).select(
        "doc_id", _is_held_out().alias("held_out"), "score", predicted, "rating", "kept"
    )


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string").cast("binary")) % 5).eqNullSafe(0)
