"""Versioned Parquet tables with blue/green publishing."""

from __future__ import annotations

import json
from collections.abc import Collection, Sequence
from contextlib import nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.operators.staging import release, stage
from tallyhouse.session import create_small_dataframe
from tallyhouse.sources import files, partitioned

#: Codec for partitioned tables, which are large and have partitions that are rewritten often.
_PARTITIONED_CODEC = "zstd"


@dataclass(frozen=True)
class Table:
    """A catalog table that alternates between a blue and a green folder.

    A new version is staged in the inactive folder. Publishing it renames a marker to the next
    version number and points the catalog at that folder. As a result, a failed job leaves the
    old data intact, a table can be rebuilt from itself in one pass, and a staged version can be
    validated before readers see it. A table must have only one writer at a time.
    """

    spark: SparkSession
    database: str
    name: str
    folder: str
    partition_by: str | None = None

    @property
    def full_name(self) -> str:
        return f"`{self.database}`.`{self.name}`"

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.full_name)

    def read(self) -> DataFrame:
        return self.spark.table(self.full_name)

    def create(self, schema: StructType | str) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self.truncate(schema)

    def borrow(self, location: str, schema: str) -> None:
        """Register a new table over external Parquet data without copying or modifying it."""
        if self.exists() or self.version() or self.partition_by:
            raise ValueError(
                f"{self.full_name} must be new and unpartitioned to borrow rows."
            )
        self._register(
            files.qualify_path(self.spark, location), StructType.fromDDL(schema)
        )

    def truncate(self, schema: StructType | str | None = None) -> None:
        """Delete all rows, including from storage. Use ``schema`` if given, else the current one."""
        target_schema = schema or self.read().schema
        empty = TableVersion(
            self,
            self.version() + 1,
            create_small_dataframe(self.spark, [], target_schema).schema,
        )
        self._clear(empty.version)
        files.make_folder(self.spark, empty.location)
        self.publish(empty)
        self._clear(empty.version - 1)

    def drop(self) -> None:
        """Drop the table and its data, if it exists. External data from ``borrow`` is left intact."""
        version = self.version()
        self._clear(version + 1)
        if version:
            self._mark(version + 1, description={})
        self.spark.sql(f"DROP TABLE IF EXISTS {self.full_name}")
        self._clear(version)

    def holds_data(self) -> bool:
        """Return whether storage contains any rows of a current, previous or staged version."""
        folders = files.glob_paths(self.spark, f"{self.folder}/*/rows=kept")
        reader = self.spark.read.schema("unread int").option(
            "recursiveFileLookup", True
        )
        return bool(folders) and not reader.parquet(*folders).isEmpty()

    def draft(self, df: DataFrame) -> StagedVersion:
        """Stage ``df`` as the next version without publishing it."""
        version = self.version() + 1
        observation = Observation()
        with (
            partitioned.unsorted(df) if self.partition_by else nullcontext(df)
        ) as source_df:
            observed_df = source_df.observe(observation, F.expr("count(*) AS rows"))
            _overwrite(observed_df, self.location(version), self.partition_by)
        return StagedVersion(self, version, df.schema, observation.get["rows"])

    def sift(
        self, df: DataFrame, condition: str, columns: Sequence[str]
    ) -> tuple[StagedVersion, DataFrame]:
        """Stage ``columns`` of the rows matching ``condition`` and store rejected rows separately.

        Both are written in one pass over ``df``. The rejected rows remain readable until the
        next version is staged.
        """
        version = self.version() + 1
        observation = Observation()
        slot = self._slot(version)
        tagged_df = df.selectExpr("*", f"if({condition}, 'kept', 'aside') AS rows")
        observed_df = tagged_df.observe(
            observation, F.expr("count_if(rows = 'kept') AS kept")
        )
        _overwrite(observed_df, slot, partition_by="rows")
        for partition in ("kept", "aside"):
            files.make_folder(self.spark, f"{slot}/rows={partition}")
        staged = StagedVersion(
            self, version, df.select(*columns).schema, observation.get["kept"]
        )
        return staged, self.spark.read.schema(df.schema).parquet(f"{slot}/rows=aside")

    def publish(self, table_version: TableVersion) -> None:
        """Make a staged version visible to readers."""
        metadata = {
            "schema": table_version.schema.jsonValue(),
            "partition_by": self.partition_by,
        }
        self._mark(table_version.version, metadata)
        self._register(table_version.location, table_version.schema)

    def replace(self, df: DataFrame) -> int:
        """Overwrite the table with ``df``, creating it if needed, and return the row count."""
        staged = self.draft(df)
        staged.publish()
        return staged.row_count

    def append(self, df: DataFrame) -> None:
        """Append ``df``, selecting the table's columns by name. Create the table if it is missing."""
        if not self.exists():
            self.replace(df)
            return
        aligned_df = df.selectExpr(self.read().columns)
        if self.version():
            aligned_df.write.insertInto(self.full_name)
        else:
            # Copy on write: external data must not be modified.
            self.replace(self.read().union(aligned_df))

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert ``df`` on ``keys`` by rewriting the whole table. Intended for small tables."""
        # Staging lets Spark broadcast a small set of updates, so existing rows are not shuffled.
        target_df, updates_df = self.read(), stage(df)
        join_condition = [target_df[key].eqNullSafe(updates_df[key]) for key in keys]
        self.replace(
            target_df.join(updates_df, join_condition, "anti").unionByName(updates_df)
        )
        release(updates_df)

    def replace_partitions(self, df: DataFrame, partitions: Collection) -> None:
        """Overwrite the given partitions in place with ``df``, leaving the others unchanged.

        A listed partition with no rows in ``df`` is emptied.
        """
        columns = self.read().columns
        observation = Observation()
        with partitioned.unsorted(df) as source_df:
            observed_df = source_df.observe(
                observation, F.collect_set(self.partition_by).alias("partitions")
            )
            observed_df.selectExpr(columns).write.insertInto(
                self.full_name, overwrite=True
            )
        nulls = ", ".join("NULL" for name in columns if name != self.partition_by)
        for partition in set(partitions) - set(observation.get["partitions"]):
            self.spark.sql(
                f"INSERT OVERWRITE {self.full_name} PARTITION ({self.partition_by} = :partition)"
                f" SELECT {nulls} WHERE false",
                {"partition": partition},
            )
        self.spark.catalog.refreshTable(self.full_name)

    def partitions(self) -> list[str]:
        """Return the partition values registered in the catalog, as strings."""
        partition_rows = self.spark.sql(f"SHOW PARTITIONS {self.full_name}").collect()
        return [row.partition.partition("=")[2] for row in partition_rows]

    def version(self) -> int:
        """Return the published version number, or 0 if nothing was ever published."""
        markers = files.glob_paths(self.spark, f"{self.folder}/_version-*")
        return max((int(marker.rpartition("-")[2]) for marker in markers), default=0)

    def location(self, version: int) -> str:
        """Return the folder that holds a version's data files."""
        return f"{self._slot(version)}/rows=kept"

    def published(self) -> TableVersion | None:
        """Return the published version recorded in storage, if any, ignoring the catalog."""
        if not (version := self.version()):
            return None
        metadata = json.loads(
            files.read_text(self.spark, f"{self._slot(version)}/_table.json")
        )
        if not metadata:
            return None
        table = Table(
            self.spark, self.database, self.name, self.folder, metadata["partition_by"]
        )
        return TableVersion(table, version, StructType.fromJson(metadata["schema"]))

    def attach(self) -> None:
        """Point the catalog at the published version if its entry is missing or stale."""
        table_version = self.published()
        if table_version is None:
            return
        if self.exists():
            entry = self.spark.sql(
                f"DESCRIBE EXTENDED {self.full_name} AS JSON"
            ).first()[0]
            if (
                files.qualify_path(self.spark, json.loads(entry)["location"])
                == table_version.location
            ):
                return
        table_version.table._register(table_version.location, table_version.schema)

    def _slot(self, version: int) -> str:
        return f"{self.folder}/{'blue' if version % 2 else 'green'}"

    def _clear(self, version: int) -> None:
        """Delete any data in a version's folder by overwriting it with an empty DataFrame."""
        if files.glob_paths(self.spark, f"{self._slot(version)}/rows=*/*"):
            empty_df = create_small_dataframe(self.spark, [], "unused int, rows string")
            _overwrite(empty_df, self._slot(version), partition_by="rows")

    def _mark(self, version: int, description: dict) -> None:
        files.write_text(
            self.spark, f"{self._slot(version)}/_table.json", json.dumps(description)
        )
        marker_prefix = f"{self.folder}/_version-"
        if version == 1:
            files.make_folder(self.spark, f"{marker_prefix}1")
        else:
            files.move(
                self.spark, f"{marker_prefix}{version - 1}", f"{marker_prefix}{version}"
            )

    def _register(self, location: str, schema: StructType) -> None:
        sql = self.spark.sql
        table_args = {"location": location}
        columns = [(field.name, field.dataType.simpleString()) for field in schema]
        if not self.exists():
            database_args = {"location": self.folder.rpartition("/")[0]}
            sql(
                f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION :location",
                database_args,
            )
        elif self.partition_by or self.read().dtypes != columns:
            sql(f"DROP TABLE {self.full_name}")
        else:
            sql(f"ALTER TABLE {self.full_name} SET LOCATION :location", table_args)
            return

        columns_ddl = ", ".join(f"`{name}` {dtype}" for name, dtype in columns)
        create_sql = f"CREATE TABLE {self.full_name} ({columns_ddl}) USING parquet LOCATION :location"
        if self.partition_by:
            options = f"OPTIONS (partitionOverwriteMode 'dynamic', compression '{_PARTITIONED_CODEC}')"
            sql(
                f"{create_sql} PARTITIONED BY ({self.partition_by}) {options}",
                table_args,
            )
            self.spark.catalog.recoverPartitions(self.full_name)
        else:
            sql(create_sql, table_args)


@dataclass(frozen=True)
class TableVersion:
    """One version of a table's data."""

    table: Table
    version: int
    schema: StructType

    @property
    def location(self) -> str:
        return self.table.location(self.version)

    def read(self) -> DataFrame:
        return self.table.spark.read.schema(self.schema).parquet(self.location)


@dataclass(frozen=True)
class StagedVersion(TableVersion):
    """A version that has been written but is not yet visible to readers of the table."""

    row_count: int

    def publish(self) -> None:
        self.table.publish(self)


def _overwrite(df: DataFrame, folder: str, partition_by: str | None) -> None:
    writer = df.write.option("partitionOverwriteMode", "static")
    codec = _PARTITIONED_CODEC if partition_by else None
    writer.parquet(
        folder, mode="overwrite", partitionBy=partition_by, compression=codec
    )
