"""Locate each source's extract and read it with its declared schema."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import catalog
from tallyhouse.catalog import TableSpec
from tallyhouse.sources.formats import (
    Extract,
    read_csv,
    read_jdbc,
    read_json,
    read_parquet,
    read_whole_parquet,
)
from tallyhouse.storage import filesystem
from tallyhouse.storage.tables import create_empty_df

log = logging.getLogger(__name__)

# File names used by source system exports, tried after the table's own name.
EXPORT_NAMES = {
    catalog.RAW_CUSTOMERS.name: ("customers.csv",),
    catalog.RAW_ORDERS.name: ("orders.json.json", "orders.json"),
    catalog.RAW_PAYMENTS.name: ("payments.csv",),
    catalog.RAW_PROFILES.name: ("customer_profile.csv",),
    catalog.RAW_RATES.name: ("raw_fx_rates_daily.csv", "fx_rates_daily.csv"),
}
# Maps each database-backed extract to its table name in the source database.
DATABASE_TABLES = {
    catalog.RAW_PROFILES.name: "customer_profile",
    catalog.RAW_RATES.name: "fx_rates_daily",
}

FILES, JDBC = "files", "jdbc"


@dataclass(frozen=True)
class Database:
    """The source database for profiles and rates: a directory of exported tables or a JDBC URL."""

    location: str
    kind: str = FILES
    # Options for Spark's JDBC reader, such as `user` or `numPartitions`.
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def __post_init__(self):
        if self.kind not in (FILES, JDBC):
            raise ValueError(
                f"the kind of a database is {FILES!r} or {JDBC!r}, not {self.kind!r}"
            )


class Extracts:
    """Reader for the extracts in one directory, which is also the default location of database tables.

    Individual sources may be missing. A missing directory is an error, so that a mistyped path cannot
    empty the warehouse. Line breaks in quoted CSV fields require `multiline_csv`.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        database: Database | None = None,
        multiline_csv: bool = False,
    ):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self.database = database or Database(self.folder)
        self.multiline_csv = multiline_csv

    def read(self, spec: TableSpec) -> DataFrame:
        """Return the extract's parseable rows with the declared columns. A missing source is treated as empty."""
        location = self.locate(spec)
        if location and not location.endswith((".csv", ".json")):
            return read_parquet(self.spark, location, spec)
        extract = self.read_whole(spec)
        if extract.rejects is not None and (rejected_count := extract.rejects.count()):
            log.warning(
                "%d records of %s cannot be read; landing it would quarantine them",
                rejected_count,
                location,
            )
        return extract.rows

    def read_whole(self, spec: TableSpec) -> Extract:
        """Return the extract's rows along with its rejected records and undeclared fields."""
        if self._is_behind_jdbc(spec):
            options = {**self.database.options, "url": self.database.location}
            return read_jdbc(self.spark, options, DATABASE_TABLES[spec.name], spec)
        if location := self.locate(spec):
            if location.endswith(".csv"):
                return read_csv(self.spark, location, spec, self.multiline_csv)
            return (read_json if location.endswith(".json") else read_whole_parquet)(
                self.spark, location, spec
            )
        if spec is catalog.RAW_PAYMENTS and filesystem.exists(
            self.spark, f"{self.folder}/payments.xlsx"
        ):
            raise ValueError(
                "workbooks are not read; export payments.xlsx as payments.csv"
            )
        if not filesystem.exists(self.spark, self.folder):
            raise FileNotFoundError(f"there is no folder of extracts at {self.folder}")
        log.warning("skipping %s, which is missing", spec.name)
        return Extract(create_empty_df(self.spark, spec))

    def locate(self, spec: TableSpec) -> str | None:
        """Return the first candidate file or directory that exists. A name without an extension implies Parquet.

        The table's lake path is tried last, so a lake can be used in place of the extracts it has ingested.
        """
        if self._is_behind_jdbc(spec):
            return None
        folder = self.database.location if spec.name in DATABASE_TABLES else self.folder
        default_names = [
            f"{spec.name}.{extension}" for extension in ("parquet", "csv", "json")
        ]
        candidate_names = (
            *default_names,
            spec.name,
            *EXPORT_NAMES.get(spec.name, ()),
            f"{spec.zone}/{spec.name}",
        )
        locations = (f"{folder}/{name}" for name in candidate_names)
        return next(
            (
                location
                for location in locations
                if filesystem.exists(self.spark, location)
            ),
            None,
        )

    def stream(
        self, spec: TableSpec, max_files_per_batch: int | None = None
    ) -> DataFrame:
        """Return a streaming DataFrame over the extract's existing and newly added Parquet files."""
        reader = self.spark.readStream.schema(spec.ddl)
        if max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
        # Use a glob because a plain path must be a directory, and an extract may be a single file.
        return reader.parquet(
            f"{filesystem.escape_glob(self.folder)}/{{{spec.name}.parquet,{spec.name}}}"
        )

    def _is_behind_jdbc(self, spec: TableSpec) -> bool:
        return spec.name in DATABASE_TABLES and self.database.kind == JDBC
