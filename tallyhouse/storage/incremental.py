"""Exactly-once upserts into plain Parquet that write each batch's changes instead of rewriting the table."""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import replace
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from tallyhouse.catalog import TableSpec
from tallyhouse.operators.joins import null_safe_join
from tallyhouse.operators.sizing import has_only_small_inputs
from tallyhouse.storage import filesystem
from tallyhouse.storage.tables import (
    SUCCESS_MARKER_OPTIONS,
    Lake,
    conform_to_schema,
    create_empty_df,
)

# Batch ID of a table's initial load. Streaming batch IDs start at 0.
STARTING_BATCH = -1
# Maximum number of keys in a page index lookup. Above this, checking each page costs more than a scan.
MAX_PROBED_KEYS = 1000
# Row limit per Parquet page, the smallest unit that a lookup reads.
PAGE_ROWS = 1000

_SUBFOLDERS = ("keys", "rows", "snapshots")


class IncrementalTable:
    """A merge-on-read table built from numbered batches, each of which may replace earlier rows by key.

    A batch consists of two directories: `keys/batch=N` holds tombstones (keys whose earlier rows are
    deleted), and `rows/batch=N` holds the inserted rows. The rows are written last and their `_SUCCESS`
    marker commits the batch, so commits are atomic and replaying a batch is a no-op.

    Files are sorted by a hash of the key, so Parquet's page index lets a lookup skip nearly all rows.

    Once `compact_every` batches have written tombstones, and the batches since the last snapshot reach
    half its size, the table is compacted into `snapshots/batch=N`, and reads start from there. A row is
    therefore rewritten a few times on average, and never in an append-only table. Data older than the
    last two snapshots is then deleted if this instance wrote it; directories from earlier runs are kept.

    A table has one writer at a time, so from its first commit an instance tracks batches in memory,
    and the cost of a commit does not depend on the number of directories.
    """

    def __init__(self, lake: Lake, spec: TableSpec, compact_every: int = 64):
        self.spark = lake.spark
        self.spec = spec
        self.path = lake.path(spec)
        self.compact_every = compact_every
        self._key_spec = replace(
            spec,
            columns={name: spec.columns[name] for name in spec.key},
            partition_by=(),
        )
        self._written: set[tuple[str, int]] = set()
        self._inherited: set[tuple[str, int]] | None = None

    def batches(self, before: int | None = None) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        return self._committed("rows", before)

    def next_batch(self) -> int:
        return max(self.batches(), default=STARTING_BATCH) + 1

    def start_with(self, build_initial_df: Callable[[], DataFrame]) -> None:
        """Compute and commit the initial load, unless the table already exists."""
        if not self.batches():
            self.commit(STARTING_BATCH, build_initial_df())

    def commit(
        self, batch_id: int, df: DataFrame, replaces: DataFrame | None = None
    ) -> bool:
        """Delete the existing rows for the keys in `replaces`, then insert `df`.

        A key may have any number of rows, so a key without new rows is deleted. Return False
        without changing anything if the batch is already committed.
        """
        if self._inherited is None:
            self._inherited = {
                (subdir, batch)
                for subdir in _SUBFOLDERS
                for batch in self._listed(subdir)
            }
        committed_batches = self.batches()
        if batch_id in committed_batches:
            return False
        if committed_batches and batch_id < committed_batches[-1]:
            raise ValueError(
                f"batch {batch_id} is older than batch {committed_batches[-1]} of {self.path}"
            )
        if committed_batches and replaces is not None:
            self._write(replaces, self._key_spec, "keys", batch_id)
        self._write(df, self.spec, "rows", batch_id)
        if committed_batches and replaces is not None and self._is_due_for_snapshot():
            self._take_snapshot(batch_id)
        return True

    def commit_difference(self, batch_id: int, desired_df: DataFrame) -> bool:
        """Sync a small table with one row per key to `desired_df`, writing only the rows that differ."""
        if not self.batches(before=batch_id):
            return self.commit(batch_id, desired_df)
        existing_df = self.read(before=batch_id)
        desired_df = conform_to_schema(desired_df, self.spec)
        return self.commit(
            batch_id,
            desired_df.subtract(existing_df),
            replaces=existing_df.subtract(desired_df),
        )

    def added_by(self, batch_id: int) -> DataFrame:
        """Return the rows inserted by a committed batch."""
        return self._read("rows", [batch_id], self.spec).select(*self.spec.columns)

    def read(
        self, before: int | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Read the table's current state, or its state before the given batch.

        If `keys` is given, it must have no duplicates, and only the matching rows are read. The key
        filter is applied first, so small lookups neither scan nor shuffle the whole table.
        """
        get_hash_filter = cache(lambda: self._hash_filter(keys))

        def filter_by_keys(df: DataFrame) -> DataFrame:
            if keys is None:
                return df
            pruned_df = (
                df if has_only_small_inputs(df) else df.filter(get_hash_filter())
            )
            return null_safe_join(
                pruned_df, keys.select(*self.spec.key), self.spec.key, "semi"
            )

        snapshot = self._committed("snapshots", before)[-1:]
        delta_batches = self._since_snapshot(before)
        if not snapshot and not delta_batches:
            return create_empty_df(self.spark, self.spec)
        df = (
            self._read("rows", delta_batches, self.spec)
            if delta_batches
            else self._read("snapshots", snapshot, self.spec)
        )
        if delta_batches and snapshot:
            df = df.unionByName(self._read("snapshots", snapshot, self.spec))
        df = filter_by_keys(df)
        if tombstone_batches := sorted(
            set(self._committed("keys")).intersection(delta_batches)
        ):
            tombstones = filter_by_keys(
                self._read("keys", tombstone_batches, self._key_spec)
            )
            tombstones = tombstones.groupBy(*self.spec.key).agg(
                F.max("batch").alias("withdrawn_by")
            )
            df = null_safe_join(
                df, tombstones, self.spec.key, "anti", expr("batch < withdrawn_by")
            )
        return df.select(*self.spec.columns)

    def _key_hash(self) -> Column:
        return F.hash(*self.spec.key) if self.spec.key else lit(0)

    def _hash_filter(self, keys: DataFrame) -> str:
        """Build a SQL predicate on the hashes of `keys`. Parquet skips pages for an OR, but not for a long IN list."""
        hashes = keys.select(self._key_hash()).take(MAX_PROBED_KEYS + 1)
        if len(hashes) > MAX_PROBED_KEYS:
            return "true"
        return " OR ".join(
            ["key_hash IS NULL", *(f"key_hash = {value}" for (value,) in hashes)]
        )

    def _write(
        self, df: DataFrame, spec: TableSpec, subdir: str, batch_id: int
    ) -> None:
        hashed_df = conform_to_schema(df, spec).withColumn("key_hash", self._key_hash())
        sort_columns = [*spec.partition_by, "key_hash"]
        if subdir == "snapshots":
            hashed_df = hashed_df.repartitionByRange(*sort_columns)
        elif spec.partition_by:
            hashed_df = hashed_df.hint("rebalance", *spec.partition_by)
        options = {
            "partitionOverwriteMode": "static",
            "parquet.page.row.count.limit": PAGE_ROWS,
            **SUCCESS_MARKER_OPTIONS,
        }
        writer = (
            hashed_df.sortWithinPartitions(*sort_columns)
            .write.mode("overwrite")
            .options(**options)
        )
        writer.partitionBy(*spec.partition_by).parquet(self._folder(subdir, batch_id))
        self._written.add((subdir, batch_id))

    def _is_due_for_snapshot(self) -> bool:
        def get_total_bytes(subdir: str, batches: list[int]) -> int:
            return sum(
                filesystem.size(self.spark, self._folder(subdir, batch))
                for batch in batches
            )

        snapshot = self._committed("snapshots")[-1:]
        tombstone_batch_count = sum(
            not snapshot or batch > snapshot[0] for batch in self._committed("keys")
        )
        if tombstone_batch_count % self.compact_every:
            return False
        return 2 * get_total_bytes("rows", self._since_snapshot()) >= get_total_bytes(
            "snapshots", snapshot
        )

    def _take_snapshot(self, batch_id: int) -> None:
        """Compact the table. Keep the previous snapshot, because a replayed batch reads the state that preceded it."""
        previous_snapshot = self._committed("snapshots")[-1:]
        self._write(self.read(), self.spec, "snapshots", batch_id)
        for subdir, batch in sorted(self._written):
            if (
                previous_snapshot
                and batch <= previous_snapshot[0]
                and (subdir, batch) != ("snapshots", previous_snapshot[0])
            ):
                fs, path = filesystem.resolve_path(
                    self.spark, self._folder(subdir, batch)
                )
                fs.delete(path, True)
                self._written.remove((subdir, batch))

    def _since_snapshot(self, before: int | None = None) -> list[int]:
        snapshots = self._committed("snapshots", before)
        return [
            batch
            for batch in self.batches(before)
            if not snapshots or batch > snapshots[-1]
        ]

    def _folder(self, subdir: str, batch_id: int) -> str:
        return f"{self.path}/{subdir}/batch={batch_id}"

    def _committed(self, subdir: str, before: int | None = None) -> list[int]:
        if self._inherited is None:
            batches = self._listed(subdir)
        else:
            batches = [
                batch
                for batch_subdir, batch in self._inherited | self._written
                if batch_subdir == subdir
            ]
        return sorted(batch for batch in batches if before is None or batch < before)

    def _listed(self, subdir: str) -> list[int]:
        markers = filesystem.matching(
            self.spark, f"{self.path}/{subdir}", "batch=*/_SUCCESS"
        )
        return [
            int(re.search(r"batch=(-?\d+)/_SUCCESS$", marker).group(1))
            for marker in markers
        ]

    def _read(self, subdir: str, batches: list[int], spec: TableSpec) -> DataFrame:
        reader = self.spark.read.schema(f"{spec.ddl}, key_hash int, batch bigint")
        reader = reader.option("basePath", f"{self.path}/{subdir}")
        return reader.parquet(*(self._folder(subdir, batch) for batch in batches))
