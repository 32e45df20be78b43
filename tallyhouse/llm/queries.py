"""Jobs that run each corpus operator on a directory of tables with production settings.

Each job returns one row per document, page, match or piece, with digests instead of full texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    crc32,
    expr,
    lower,
    lpad,
    sha2,
    struct,
    when,
)

from tallyhouse.llm.corpus import document_key, read_table, text_or_empty, word_count
from tallyhouse.llm.language import fit_language_model
from tallyhouse.llm.line_dedup import apply_bitmaps, build_keep_bitmaps
from tallyhouse.llm.mixing import mix_sources, assign_cyclic_weights
from tallyhouse.llm.packing import pack_documents, unpack_pieces
from tallyhouse.llm.quality import rate_quality
from tallyhouse.llm.sharding import assign_shards
from tallyhouse.llm.simhash import find_near_duplicate_groups
from tallyhouse.llm.toxicity import fit_toxicity_model
from tallyhouse.llm.url_filter import ALLOW, BLOCK, classify_urls, url_host
from tallyhouse.llm.vector_search import quantize, top_inner_products
from tallyhouse.operators.joins import null_safe_join
from tallyhouse.storage.scratch import materialize

LINE_DEDUP_PARAMS = {"min_documents": 10, "keep_first": False, "min_length": 1}
NEAR_DEDUP_PARAMS = {"shingle_words": 3, "radius": 3}
SOURCE_WEIGHTS = (3, 1, 2)
MIX_PARAMS = {"budget": 1.5, "max_epochs": 2}
SEQUENCE_TOKENS = 1024
SHARDS = 24
URL_RULES = {
    "org/": ALLOW,
    "example.org/es/": BLOCK,
    "example.org/en/1": BLOCK,
    "com/fr/": ALLOW,
    "com/de/": BLOCK,
}
# Hostname keywords that mark pages as unwanted, providing training labels for the path templates.
UNWANTED_HOST_WORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "escort",
    "pills",
    "poker",
    "porn",
    "spam",
    "xxx",
)


def drop_boilerplate_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove lines that occur in ten or more documents, and return a digest of each document's remaining text."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    deduplicated = apply_bitmaps(docs, build_keep_bitmaps(docs, **LINE_DEDUP_PARAMS))
    return deduplicated.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        sha2(text_or_empty(), 256).alias("kept_sha256"),
    )


def identify_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict every document's language, with a third of the documents held out from training."""
    docs = read_table(spark, sf_dir, "documents").select(
        "doc_id", "text", "lang", _is_in_fold(1, 3).alias("held_out")
    )
    model = fit_language_model(docs.filter("NOT held_out"))
    predictions = docs.withColumn("prediction", model.predict("text"))
    return predictions.selectExpr(
        "doc_id", "held_out", "prediction.lang AS lang_pred", "prediction.score"
    )


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the top ten matches by inner product among all embeddings for each one whose id is divisible by 100."""
    vectors = read_table(spark, sf_dir, "embeddings").select(
        "vec_id", quantize("embedding", 1024).alias("vector")
    )
    return top_inner_products(vectors, vectors.filter("vec_id % 100 = 0"), k=10)


def judge_page_urls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block each page by the longest matching URL rule, falling back to its path template."""
    has_unwanted_word = url_host("url").rlike(
        rf"\b(?:{'|'.join(UNWANTED_HOST_WORDS)})\b"
    )
    return classify_urls(
        read_table(spark, sf_dir, "pages"),
        URL_RULES,
        unwanted=when(has_unwanted_word, True),
    )


def group_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(
        read_table(spark, sf_dir, "documents"), **NEAR_DEDUP_PARAMS
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def shard_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign documents to 24 shards balanced by bytes, tokens and rows, co-locating identical texts."""
    return assign_shards(read_table(spark, sf_dir, "documents"), SHARDS).selectExpr(
        "document.doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "tokens",
    )


def score_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document for toxicity, with a fifth of the documents held out from training."""
    docs = read_table(spark, sf_dir, "documents")
    is_held_out = _is_in_fold(0, 5)
    model = fit_toxicity_model(
        docs, read_table(spark, sf_dir, "labels").filter(~is_held_out)
    )
    scored = docs.select(
        "doc_id", is_held_out.alias("held_out"), model.score("text").alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def pack_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1,024 tokens, and return each piece's sequence and offset."""
    pieces = unpack_pieces(
        pack_documents(read_table(spark, sf_dir, "documents"), capacity=SEQUENCE_TOKENS)
    )
    checksum = crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def mix_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mix sources with weights cycling through 3, 1 and 2, and count the words sampled from each document."""
    key = struct(document_key().alias("document"), "source").alias("key")
    docs = read_table(spark, sf_dir, "documents")
    doc_sizes = materialize(
        docs.select("doc_id", "source", key, word_count(text_or_empty()).alias("size")),
        "document-sizes",
    )
    weights = assign_cyclic_weights(doc_sizes, SOURCE_WEIGHTS)
    mix = mix_sources(
        doc_sizes, weights, **MIX_PARAMS, size=col("size"), key=col("key.document")
    )
    epoch_counts = mix.rows.groupBy("key").agg((F.max("epoch") + 1).alias("epochs"))
    with_epochs = doc_sizes.join(epoch_counts, "key", "left")
    return null_safe_join(
        with_epochs, broadcast(mix.sources), ["source"], "inner"
    ).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * coalesce(epochs, 0) AS taken",
        "source",
    )


def rate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents as `kept` if the quality model accepts them and they are neither short nor mostly repetitive."""
    scored = rate_quality(read_table(spark, sf_dir, "documents"))
    return scored.withColumn(
        "base_failed", expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words")
    ).selectExpr(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "is_good AND NOT base_failed AS kept",
        "probability",
    )


def _is_in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the checksum of `doc_id` assigns a row to `fold`. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % n_folds).eqNullSafe(
        fold
    )
