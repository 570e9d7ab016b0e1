"""A warehouse of tables stored under one root folder, with one catalog database per layer."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import SparkSession

from tallyhouse.sources import files
from tallyhouse.sources.tables import Table

LAYERS = ("bronze", "silver", "gold", "quarantine", "audit")

#: Sandboxes created by this process that have not been dropped yet.
_sandboxes: list[Warehouse] = []


@dataclass(frozen=True)
class Warehouse:
    """The tables stored under ``root``, in databases named ``<prefix><layer>``."""

    spark: SparkSession
    root: str
    prefix: str = ""

    @classmethod
    def open(cls, spark: SparkSession, root: str, prefix: str = "") -> Warehouse:
        """Open a new or existing warehouse at ``root`` and sync the catalog with storage.

        This also restores the tables in a session that has no metastore and an empty catalog.
        """
        warehouse = cls(spark, files.qualify_path(spark, root), prefix)
        for layer in LAYERS:
            warehouse._require_own_database(layer)
            for folder in files.glob_paths(spark, f"{warehouse.root}/{layer}/*"):
                warehouse.table(layer, folder.rpartition("/")[2]).attach()
        return warehouse

    @classmethod
    def sandbox(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse for trial loads that lasts until the application ends."""
        sandbox = cls(
            spark,
            files.create_scratch_folder(spark),
            f"sandbox_{files.generate_unique_name()}_",
        )
        _sandboxes.append(sandbox)
        return sandbox

    def table(self, layer: str, name: str, partition_by: str | None = None) -> Table:
        """Return a handle to a table in this warehouse. The table need not exist yet."""
        folder = f"{self.root}/{layer}/{name}"
        return Table(self.spark, self.prefix + layer, name, folder, partition_by)

    def _require_own_database(self, layer: str) -> None:
        """Raise if the database exists at another location, to avoid replacing unrelated tables."""
        name = self.prefix + layer
        catalog = self.spark.catalog
        if catalog.databaseExists(name):
            location = files.qualify_path(
                self.spark, unquote(catalog.getDatabase(name).locationUri)
            )
            if location != f"{self.root}/{layer}":
                raise ValueError(
                    f"Database {name} lies at {location}; choose another prefix."
                )


@contextmanager
def dropping_sandboxes() -> Iterator[None]:
    """On exit, drop sandbox databases created in this block so they do not stay in a metastore."""
    initial_count = len(_sandboxes)
    try:
        yield
    finally:
        while len(_sandboxes) > initial_count:
            sandbox = _sandboxes.pop()
            for layer in LAYERS:
                sandbox.spark.sql(
                    f"DROP DATABASE IF EXISTS `{sandbox.prefix}{layer}` CASCADE"
                )
