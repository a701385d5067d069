"""Catalog of source table locations, so jobs can read tables by name."""

import os
import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fundwatch.functions.dates import in_date_range
from fundwatch.session import map_concurrently
from fundwatch.sources.client_rows import ClientIds, fetch_client_rows
from fundwatch.sources.database import DEFAULT_CONNECTIONS, Database, DatabaseTable
from fundwatch.sources.files import read_table
from fundwatch.sources.folders import Scratch
from fundwatch.sources.schemas import SCHEMAS, conform


@dataclass(frozen=True)
class FileTable:
    """A source table in a Parquet or CSV file or directory."""

    path: str
    file_format: str = "parquet"
    source_names: Mapping[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class Sources:
    """A deployment's source tables, each conformed to its declared schema on read."""

    spark: SparkSession
    locations: Mapping[str, FileTable | DatabaseTable]

    @classmethod
    def at(cls, spark: SparkSession, location: str) -> "Sources":
        """Create a catalog from a ``.toml`` config file or a directory of Parquet files."""
        return (cls.from_config if location.endswith(".toml") else cls.in_folder)(
            spark, location
        )

    @classmethod
    def in_folder(
        cls, spark: SparkSession, folder: str, file_format: str = "parquet"
    ) -> "Sources":
        """Create a catalog of tables stored as ``<folder>/<table>.<file_format>``."""
        paths = {name: f"{folder}/{name}.{file_format}" for name in SCHEMAS}
        return cls(
            spark, {name: FileTable(path, file_format) for name, path in paths.items()}
        )

    @classmethod
    def from_config(cls, spark: SparkSession, config_file: str) -> "Sources":
        """Create a catalog of file and database tables from a TOML config (see the README).

        The config references credentials by environment variable name rather than storing them.
        """
        with open(config_file, "rb") as stream:
            config = tomllib.load(stream)
        databases = {
            name: _build_database(**spec)
            for name, spec in config.get("databases", {}).items()
        }
        locations = {}
        for name, spec in config.get("tables", {}).items():
            if name not in SCHEMAS:
                raise ValueError(
                    f"{config_file}: {name!r} is not one of {sorted(SCHEMAS)}"
                )
            if "database" in spec:
                locations[name] = DatabaseTable(
                    **spec | {"database": databases[spec["database"]]}
                )
            else:
                locations[name] = FileTable(**spec)
        return cls(spark, locations)

    def read(self, table: str, columns: Sequence[str] | None = None) -> DataFrame:
        """Read a table's current contents, optionally selecting only some declared ``columns``."""
        if table not in self.locations:
            raise ValueError(f"No location is configured for table {table!r}")
        location = self.locations[table]
        if isinstance(location, DatabaseTable):
            source_df = location.load(self.spark, SCHEMAS[table])
        else:
            source_df = read_table(self.spark, location.path, location.file_format)
        return conform(source_df, table, columns, location.source_names)

    def read_all(self, tables: Sequence[str]) -> dict[str, DataFrame]:
        """Read several tables by name, listing files and fetching schemas concurrently."""
        return dict(zip(tables, map_concurrently(self.spark, self.read, tables)))

    def read_nav(
        self, start: date, end: date, columns: Sequence[str] | None = None
    ) -> DataFrame:
        """Read nav rows dated ``start`` through ``end``. Database reads are partitioned by date."""
        nav = {
            name: loc.dated(start, end)
            for name, loc in self._in_databases(["nav"]).items()
        }
        nav_df = replace(self, locations={**self.locations, **nav}).read("nav", columns)
        return nav_df.filter(in_date_range(col("nav_date"), start, end))

    def read_for_clients(
        self, tables: Sequence[str], clients: ClientIds, scratch: Scratch
    ) -> dict[str, DataFrame]:
        """Like ``read_all``, but filter database tables by client and stage them in ``scratch``.

        File-based tables are returned in full, to be filtered in Spark.
        """
        db_tables = self._in_databases(tables)
        dfs = self.read_all([name for name in tables if name not in db_tables])
        dfs |= fetch_client_rows(self.spark, db_tables, clients, scratch)
        return {name: dfs[name] for name in tables}

    def _in_databases(self, tables: Sequence[str]) -> dict[str, DatabaseTable]:
        locations = {name: self.locations.get(name) for name in tables}
        return {
            name: loc
            for name, loc in locations.items()
            if isinstance(loc, DatabaseTable)
        }


def _build_database(
    url: str,
    options: Mapping[str, str] | None = None,
    options_from_env: Mapping[str, str] | None = None,
    connections: int = DEFAULT_CONNECTIONS,
    work_schema: str | None = None,
    max_listed_ids: int | None = None,
) -> Database:
    secrets = {
        option: os.environ[name] for option, name in (options_from_env or {}).items()
    }
    return Database(
        url, {**(options or {}), **secrets}, connections, work_schema, max_listed_ids
    )
