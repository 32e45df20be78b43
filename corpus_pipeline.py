"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the corpus directory. Every stage
except the last returns the five columns of `documents` and drops any others.
Empty input produces empty output at every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tallyhouse.llm.corpus import read_table
from tallyhouse.llm.language import fit_language_model, filter_by_language_score
from tallyhouse.llm.line_dedup import apply_bitmaps, build_keep_bitmaps
from tallyhouse.llm.mixing import mix_sources, assign_cyclic_weights
from tallyhouse.llm.packing import pack_documents
from tallyhouse.llm.queries import (
    LINE_DEDUP_PARAMS,
    MIX_PARAMS,
    NEAR_DEDUP_PARAMS,
    SEQUENCE_TOKENS,
    SOURCE_WEIGHTS,
)
from tallyhouse.llm.simhash import drop_near_duplicates
from tallyhouse.storage.scratch import new_folder, scratch_scope

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no language learned from `lang`.

    Rows with a null `lang` are scored on their text like any other. Duplicate rows are preserved.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    return filter_by_language_score(docs, fit_language_model(docs))


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more documents and recompute `n_chars`.

    No rows are dropped, even if all their lines are removed. Null text stays null.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    cleaned_df = apply_bitmaps(docs, build_keep_bitmaps(docs, **LINE_DEDUP_PARAMS))
    return cleaned_df.withColumn("n_chars", length("text").cast("long")).select(
        *DOCUMENT_COLUMNS
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the smallest ID per near-duplicate cluster. Null and empty texts form one cluster."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS), **NEAR_DEDUP_PARAMS)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample whole rows, each at most twice, to match the source weights. Null counts as its own source."""
    docs = docs.select(*DOCUMENT_COLUMNS)
    return mix_sources(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), **MIX_PARAMS
    ).rows.select(*DOCUMENT_COLUMNS)


def pack_for_training(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack all rows, including duplicates, into token ID sequences. Null text yields only the end token."""
    return pack_documents(docs, capacity=SEQUENCE_TOKENS)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_boilerplate),
    ("simhash_near_dedup", remove_near_duplicates),
    ("mixing", mix_to_weights),
    ("packing", pack_for_training),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on `documents` and return the training sequences.

    Each stage is checkpointed to Parquet under its name, so losing an executor only reruns some tasks
    of one stage. `output_dir` must be a new directory and defaults to one in the shared directory.
    """
    output_dir = output_dir or new_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with scratch_scope(spark):
            result_df = stage(spark, docs, sf_dir)
            result_df.write.parquet(f"{output_dir}/{name}")
        docs = spark.read.schema(result_df.schema).parquet(f"{output_dir}/{name}")
    return docs
