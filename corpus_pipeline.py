"""Pipeline from raw documents to training sequences: filter, deduplicate, mix and pack.

Each stage takes the Spark session, the previous stage's output and the input data directory.
Every stage except the last preserves its input columns.

Stages that send text to Python workers limit the Arrow batch size unless the session already sets
one. The limit stays set after the stage returns because evaluation is lazy; `run` unsets it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from snapwake.functions.columns import pack_struct as as_struct
from snapwake.llm import jobs
from snapwake.llm.jaccard import drop_near_duplicates
from snapwake.llm.language import identify_language
from snapwake.llm.language_profiles import LanguageProfiles
from snapwake.llm.mixing import mix_sources
from snapwake.llm.packing import pack_documents
from snapwake.llm.quality_rules import apply_quality_rules, learn_quality_rules
from snapwake.sources.scratch import materialize_result

# Columns that the operators read but never modify.
_INPUT_COLUMNS = ["doc_id", "text", "lang", "source"]

# Each task holds several off-heap copies of a batch, across the JVM and its Python worker.
# At Spark's default of 64 MB, that adds up to a few hundred MB per core.
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_MAX_ARROW_BATCH_BYTES = 3 * 2**20


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with too few letters or no confident match to a corpus language."""
    _limit_arrow_batch_size(spark)
    language_df = identify_language(
        _pack_extra_columns(docs), LanguageProfiles.train(docs)
    )
    return _restore_input_columns(language_df.filter("kept"), docs)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, empty or repetitive, or that fail a quality rule learned
    from the labels."""
    rules = learn_quality_rules(docs, jobs.read_table(spark, sf_dir, "labels"))
    return _restore_input_columns(
        apply_quality_rules(_pack_extra_columns(docs), rules).filter("kept"), docs
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact duplicates, near duplicates and repeated rows, keeping each group's lowest id."""
    _limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight. Copies keep the original id."""
    return _restore_input_columns(
        mix_sources(_pack_extra_columns(docs), jobs.MIXTURE), docs
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into training sequences, each with its token `ids` and their checksum."""
    _limit_arrow_batch_size(spark)
    return pack_documents(docs, jobs.load_vocabulary()).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_rules", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("mixing", mix),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`. Empty input yields an empty result.

    Each stage's output is materialized in the shared directory, after which the previous stage's
    intermediate data is deleted.
    """
    docs = jobs.read_table(spark, sf_dir, "documents")
    previous_result = None
    original_batch_bytes = spark.conf.get(_ARROW_BATCH_BYTES_KEY, None)
    try:
        for name, stage in STAGES:
            result = materialize_result(name, stage, spark, docs, sf_dir)
            if previous_result:
                previous_result.folder.remove()
            docs, previous_result = result.rows, result
    finally:
        if original_batch_bytes is None:
            spark.conf.unset(_ARROW_BATCH_BYTES_KEY)
    return docs


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, _MAX_ARROW_BATCH_BYTES)


def _pack_extra_columns(docs: DataFrame) -> DataFrame:
    """Pack the extra columns of `docs` into a struct so operator output cannot overwrite them."""
    extra_columns = [name for name in docs.columns if name not in _INPUT_COLUMNS]
    return docs.select(
        *_INPUT_COLUMNS, as_struct(["doc_id", *extra_columns]).alias("others")
    )


def _restore_input_columns(packed_df: DataFrame, docs: DataFrame) -> DataFrame:
    """Unpack the extra columns and select only the original columns of `docs`."""
    extras = col("others")
    return packed_df.select(
        *(c if c in _INPUT_COLUMNS else extras[c].alias(c) for c in docs.columns)
    )
