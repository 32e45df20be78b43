"""Corpus-wide line deduplication, which removes boilerplate such as menus, footers and licence notices.

Lines are shuffled as 128-bit hashes. They are range-partitioned and sorted by hash, document and
position, so a single pass finds each hash's first occurrence and document count. The result is a
run-length encoded keep bitmap per document. Only built-in Spark functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    count_if,
    element_at,
    flatten,
    get,
    isnotnull,
    isnull,
    lag,
    length,
    lit,
    posexplode,
    rank,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyhouse.llm.corpus import WHITE_SPACE, ascii_lower, document_key, text_or_empty
from tallyhouse.storage.scratch import materialize

_HASH_COLUMNS = ["hash_high", "hash_low"]
# Hot key detection: at this sample size, a line filling over about 10% of a shuffle partition reaches the threshold.
_SAMPLE_ROWS_PER_PARTITION = 200
_MIN_HOT_LINE_SAMPLES = 20


def build_keep_bitmaps(
    docs: DataFrame,
    min_documents: int = 1,
    keep_first: bool = True,
    min_length: int = 1,
) -> DataFrame:
    """Build each document's bitmap of lines to keep, as `document`, `n_lines`, `n_dropped` and `keep_runs`.

    The deduplication key is the line with whitespace trimmed and ASCII letters lowercased. If a key
    has at least `min_length` code points and occurs in at least `min_documents` documents, all its
    occurrences are dropped, except the first by id and position when `keep_first` is set.
    `keep_runs` lists the bitmap's runs of ones as (start, length), with zero-based line numbers.

    Null or empty text counts as one empty line. Duplicate rows count as one document and produce
    one output row. Null ids sort first.
    """
    lines = materialize(_hash_lines(docs, min_length), "line-hashes")
    dropped_lines = _find_lines_to_drop(
        lines.filter("hash_high IS NOT NULL").drop("n_lines"), min_documents, keep_first
    )
    # A sentinel after the last line terminates the final run and ensures that every document has a row.
    sentinels = lines.filter("line_no = 0").select(
        "document", col("n_lines").alias("line_no")
    )
    gaps = (
        dropped_lines.union(sentinels)
        .groupBy("document")
        .agg(sort_array(collect_set("line_no")).alias("gaps"))
    )
    return gaps.select(
        "document",
        element_at("gaps", -1).cast("long").alias("n_lines"),
        (size("gaps") - 1).cast("long").alias("n_dropped"),
        _gaps_to_runs(col("gaps")).alias("keep_runs"),
    )


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Return every row with its dropped lines removed from `text`. Null text stays null.

    Adds `n_lines` and `n_dropped`, overwriting any existing columns with those names.
    """
    keyed_docs = docs.select(document_key().alias("document"), struct("*").alias("row"))
    # Build a shuffle hash join on the narrow bitmap side to avoid sorting the texts.
    joined = keyed_docs.join(bitmaps.hint("shuffle_hash"), "document").withColumn(
        "lines", split("row.text", "\n")
    )
    kept_lines = flatten(
        transform(
            "keep_runs", lambda run: F.slice("lines", run["start"] + 1, run["length"])
        )
    )
    is_unchanged = (col("n_dropped") == 0) | isnull("lines")
    row = col("row").withField(
        "text",
        when(is_unchanged, col("row.text")).otherwise(array_join(kept_lines, "\n")),
    )
    row = row.withField("n_lines", col("n_lines")).withField(
        "n_dropped", col("n_dropped")
    )
    return joined.select(row.alias("row")).select("row.*")


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    """Explode documents into one hashed row per line. `hash_high` is null for keys shorter than `min_length`."""
    split_docs = docs.select(
        document_key().alias("document"), split(text_or_empty(), "\n").alias("lines")
    )
    with_line_counts = split_docs.withColumn("n_lines", size("lines"))
    lines = with_line_counts.select(
        "document", "n_lines", posexplode("lines").alias("line_no", "line")
    )
    trimmed = lines.withColumn("line", btrim("line", lit(WHITE_SPACE)))
    return trimmed.withColumn("key", ascii_lower(col("line"))).select(
        "document",
        "n_lines",
        "line_no",
        when(length("key") >= min_length, xxhash64("key")).alias("hash_high"),
        xxhash64(lit(1), "key").alias("hash_low"),
    )


def _find_lines_to_drop(
    lines: DataFrame, min_documents: int, keep_first: bool
) -> DataFrame:
    """Return the `document` and `line_no` of every line to drop.

    Hot lines are already known to be frequent and need no count. To avoid skew, their occurrences
    after the `witness` document are salted by document (`slice`), so range partitioning spreads them
    across tasks. The first occurrence is in the null slice, which ends with the `witness` document.
    """
    joined = lines.join(
        broadcast(_find_hot_lines(lines, min_documents)), _HASH_COLUMNS, "left"
    )
    salted = joined.select(
        *lines.columns,
        isnotnull("witness").alias("is_hot"),
        when(col("document") > col("witness"), col("document")).alias("slice"),
    )
    partitioned = salted.repartitionByRange(
        *_HASH_COLUMNS, "slice"
    ).sortWithinPartitions(*_HASH_COLUMNS, "slice", "document", "line_no")
    window = Window.partitionBy(*_HASH_COLUMNS, "slice").orderBy("document", "line_no")
    ranked = partitioned.withColumns(
        {"previous": lag("document").over(window), "occurrence": rank().over(window)}
    )
    is_new_document = ~col("document").eqNullSafe(col("previous"))
    n_documents = count_if(is_new_document).over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    frequent_lines = ranked.withColumn("n_documents", n_documents).filter(
        f"is_hot OR n_documents >= {min_documents}"
    )
    if keep_first:
        frequent_lines = frequent_lines.filter("occurrence > 1 OR slice IS NOT NULL")
    return frequent_lines.select("document", "line_no")


def _find_hot_lines(lines: DataFrame, min_documents: int) -> DataFrame:
    """Return hashes that are frequent within a sample alone, each with its first sampled document as `witness`.

    There are at most about ten per shuffle partition. Any that the sample misses get the regular window count.
    """
    sample_size = _SAMPLE_ROWS_PER_PARTITION * int(
        lines.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    sample = lines.sample(
        fraction=sample_size / max(lines.count(), sample_size), seed=1
    )
    doc_counts = sample.groupBy(*_HASH_COLUMNS).agg(
        count_distinct("document").alias("seen"), F.min("document").alias("witness")
    )
    return doc_counts.filter(
        col("seen") >= max(min_documents, _MIN_HOT_LINE_SAMPLES)
    ).drop("seen")


def _gaps_to_runs(gaps: Column) -> Column:
    def build_preceding_run(gap: Column, index: Column) -> Column:
        start = coalesce(get(gaps, index - 1) + 1, lit(0))
        return struct(start.alias("start"), (gap - start).alias("length"))

    return F.filter(transform(gaps, build_preceding_run), lambda run: run["length"] > 0)
