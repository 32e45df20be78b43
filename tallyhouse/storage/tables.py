"""Parquet tables with declared schemas, organized into zones under one root directory."""

from __future__ import annotations

import logging
from collections.abc import Collection, Mapping
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from tallyhouse.catalog import TableSpec
from tallyhouse.operators.sizing import has_only_small_inputs
from tallyhouse.session import run_in_parallel
from tallyhouse.storage import filesystem
from tallyhouse.storage.scratch import COMPACT_WRITE_OPTIONS, new_folder

log = logging.getLogger(__name__)

SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

RowCounts = dict[TableSpec, int]


def conform_to_schema(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Select only the declared columns, in schema order and cast to their declared types."""
    return df.selectExpr(
        *(
            f"CAST(`{name}` AS {dtype}) AS `{name}`"
            for name, dtype in spec.columns.items()
        )
    )


def create_empty_df(spark: SparkSession, spec: TableSpec) -> DataFrame:
    """Return an empty DataFrame with the declared schema."""
    columns = ", ".join(
        f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in spec.columns.items()
    )
    return spark.sql(f"SELECT {columns} LIMIT 0")


def write_parquet(
    df: DataFrame, spec: TableSpec, path: str, overwrite: str = "static"
) -> int:
    """Overwrite `path` with `df` and return the row count observed during the write.

    Small partitioned tables are rebalanced to reduce the number of files per partition. Large tables
    skip that shuffle, so every task writes a file to each partition it has rows for.
    """
    df = conform_to_schema(df, spec)
    if spec.partition_by and has_only_small_inputs(df):
        df = df.hint("rebalance", *spec.partition_by)
    observation = Observation()
    df = df.observe(observation, count("*").alias("rows"))
    if spec.sort_by:
        df = df.sortWithinPartitions(*spec.partition_by, *spec.sort_by)
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", overwrite)
        .options(**SUCCESS_MARKER_OPTIONS, **COMPACT_WRITE_OPTIONS)
        .partitionBy(*spec.partition_by)
        .parquet(path)
    )
    row_count = observation.get["rows"]
    log.info("wrote %d rows to %s", row_count, path)
    return row_count


class Lake:
    """A set of tables under one root directory, which defaults to a new path in the shared directory."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root).rstrip("/") if root else new_folder(spark, "lake")

    def path(self, spec: TableSpec) -> str:
        return f"{self.root}/{spec.zone}/{spec.name}"

    def has(self, spec: TableSpec) -> bool:
        return filesystem.exists(self.spark, self.path(spec))

    def read(self, spec: TableSpec) -> DataFrame:
        """Read the table, or return an empty DataFrame if it does not exist."""
        if not self.has(spec):
            return create_empty_df(self.spark, spec)
        return self.spark.read.schema(spec.ddl).parquet(self.path(spec))

    def replace(self, spec: TableSpec, df: DataFrame) -> int:
        """Overwrite the whole table, even if `df` is empty, and return the number of rows written."""
        return write_parquet(df, spec, self.path(spec))

    def replace_all(self, tables: Mapping[TableSpec, DataFrame]) -> RowCounts:
        """Overwrite several independent tables in parallel."""
        row_counts = run_in_parallel(
            self.spark,
            *(partial(self.replace, spec, df) for spec, df in tables.items()),
        )
        return dict(zip(tables, row_counts))

    def store(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        """Overwrite the whole table and read it back."""
        self.replace(spec, df)
        return self.read(spec)

    def append(self, spec: TableSpec, df: DataFrame) -> None:
        conform_to_schema(df, spec).write.mode("append").partitionBy(
            *spec.partition_by
        ).parquet(self.path(spec))

    def replace_partitions(
        self, spec: TableSpec, df: DataFrame, partitions_to_drop: Collection[str] = ()
    ) -> None:
        """Overwrite only the partitions present in `df`, using dynamic partition overwrite.

        `df` may be read from the table itself, because Spark swaps in the new partitions only after
        the last task has finished. The partitions in `partitions_to_drop` are overwritten with no rows,
        which removes them.
        """
        (partition_column,) = spec.partition_by
        write_parquet(df, spec, self.path(spec), overwrite="dynamic")
        # Only SQL can overwrite a named partition. A new session isolates the temp views and config from the caller.
        for value in partitions_to_drop:
            session = self.spark.newSession()
            session.conf.set("spark.sql.sources.partitionOverwriteMode", "static")
            Lake(session, self.root).read(spec).createTempView("stored")
            create_empty_df(session, spec).drop(partition_column).createTempView(
                "nothing"
            )
            session.sql(
                f"INSERT OVERWRITE stored PARTITION ({partition_column} = '{value}') TABLE nothing"
            )
