"""Versioned storage for a set of tables at one location.

Jobs write each table to a new folder, then commit a small manifest under ``_versions`` that lists the folders of all
tables. Readers resolve tables through the manifests, so commits are atomic, a job can replace a table it is reading,
and earlier versions stay readable. Nothing is overwritten or deleted. A table that is not in a manifest falls back to
the landed files (see ``landing``), so a plain folder of Parquet tables is version 0.

Appends and upserts write only the incoming rows, so a small change is cheap regardless of table size.
Reads then have more folders to merge, until ``compacted`` rewrites them as one.

A location supports one writer at a time. A job that hits a version conflict on commit fails and can be retried.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from typing import Any, Literal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, lit, rank
from pyspark.sql.types import StructType

from dealmill.operators.rows import build_upsert_rows, empty_df, union_all, upsert
from dealmill.schemas import TABLE_SCHEMAS, to_ddl
from dealmill.session import run_concurrently
from dealmill.sources.files import SharedPath
from dealmill.sources.landing import (
    JSON_WRITE_OPTIONS,
    LandedTable,
    find_landed_table,
    list_landed_tables,
)
from dealmill.sources.scratch import materialize, new_scratch_path

# Holds the sequence number of the upsert that wrote each row.
UPSERT_SEQUENCE_COLUMN = "_upsert"

# Maps each folder of a table to its active day partitions. None means the entire folder.
Folders = dict[str, list[str] | None]


@dataclass(frozen=True)
class Write:
    """Rows to write to a table, and the write mode. A bare DataFrame is equivalent to ``Write(rows)``.

    ``upsert`` merges on ``keys`` like ``operators.rows.upsert``. If ``day_column`` (a non-null date) is set, the rows
    are partitioned by day, and ``replace_days`` replaces only the partitions present in ``rows``. ``marks`` is
    metadata committed with the rows.
    """

    rows: DataFrame
    mode: Literal["replace", "append", "upsert", "replace_days"] = "replace"
    keys: Sequence[str] = ()
    insert_only: Sequence[str] = ()
    day_column: str | None = None
    format: Literal["parquet", "json", "text"] = "parquet"
    marks: Mapping[str, Any] = field(default_factory=dict)


@dataclass(frozen=True)
class TableFiles:
    """Manifest entry for a published table. Rows in each of ``upserts`` replace earlier rows with the same ``keys``."""

    schema: dict
    folders: Folders
    format: str = "parquet"
    day_column: str | None = None
    keys: list[str] = field(default_factory=list)
    upserts: list[str] = field(default_factory=list)

    def paths(self) -> list[str]:
        return [
            f"{path}/{day}".rstrip("/")
            for path, days in self.folders.items()
            for day in days or [""]
        ]

    def can_take(self, write: Write) -> bool:
        """Return whether ``write`` can be applied incrementally. Different keys or column types require a rewrite."""
        types = {
            column.name: column.dataType.simpleString()
            for column in StructType.fromJson(self.schema)
        }
        types_compatible = (
            write.mode == "replace_days"
            or dict(write.rows.dtypes).items() <= types.items()
        )
        return (
            bool(self.folders)
            and types_compatible
            and self.keys in ([], list(write.keys))
        )


@dataclass(frozen=True)
class Tables:
    """A snapshot of the tables at a location, as of one version.

    ``marks`` is metadata that jobs commit with the data. ``origins`` maps each location these tables were branched
    from to its version at that point; tables landed at those locations are also included.
    """

    spark: SparkSession
    location: str
    version: int = 0
    published: dict[str, TableFiles] = field(default_factory=dict)
    marks: dict[str, Any] = field(default_factory=dict)
    origins: dict[str, int] = field(default_factory=dict)

    def __contains__(self, name: str) -> bool:
        return name in self.published or self._landed(name) is not None

    def __getitem__(self, name: str) -> DataFrame:
        df = self._read(name)
        if df is None:
            raise KeyError(f"There is no table {name} at {self.location}.")
        return df

    def names(self) -> set[str]:
        """Return the names of all published and landed tables."""
        return set(self.published).union(
            *[
                list_landed_tables(self.spark, folder)
                for folder in self._landing_folders()
            ]
        )

    def or_empty(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Return the table, or an empty DataFrame if it is missing. Pass ``schema`` if none is declared for it."""
        df = self._read(name)
        if df is not None:
            return df
        return empty_df(
            self.spark,
            (
                f"struct<{to_ddl(TABLE_SCHEMAS[name])}>"
                if name in TABLE_SCHEMAS
                else schema
            ),
        )

    def stream(self, name: str, files_per_increment: int | None = None) -> DataFrame:
        """Read a table's landed files as a stream."""
        landed = self._landed(name)
        if landed is None:
            raise KeyError(f"No files of {name} have landed at {self.location}.")
        return landed.stream(files_per_increment)

    def folders(self, name: str) -> list[str]:
        """Return a table's data paths. External tools can read them directly once the table is compacted."""
        if name in self.published:
            return self.published[name].paths() + self.published[name].upserts
        landed = self._landed(name)
        return [landed.path] if landed else []

    def emptied(self, names: Iterable[str], **marks: Any) -> Tables:
        """Return a snapshot at the same version with the given tables truncated, as the base for a full refresh."""
        empty = {
            name: TableFiles(self[name].schema.jsonValue(), {})
            for name in self.names().intersection(names)
        }
        return replace(self, published=self.published | empty, marks=self.marks | marks)

    def continued_at(self, location: str | None) -> Tables:
        """Branch these tables to ``location``, alongside any already there. Unchanged tables are not copied.

        If the target was already branched from this version, return its latest version. Raise ``ValueError`` if a
        table here would shadow a target table of the same name that is neither its ancestor nor its descendant.
        """
        target = open_tables(self.spark, location)
        if target.location == self.location:
            return self
        if target.origins.get(self.location) == self.version:
            return target
        if self.origins.get(target.location) != target.version and (
            conflicts := target.names() & self.names()
        ):
            conflict_names = ", ".join(sorted(conflicts))
            raise ValueError(
                f"{target.location} has its own {conflict_names}, unrelated to {self.location}."
            )
        return replace(
            target,
            published=target.published | self.published,
            marks=target.marks | self.marks,
            origins=target.origins | self.origins | {self.location: self.version},
        )

    def publish(self, tables: Mapping[str, DataFrame | Write], **marks: Any) -> Tables:
        """Write the given tables concurrently and commit them as the next version. Other tables are unchanged."""
        writes = {
            name: data if isinstance(data, Write) else Write(data)
            for name, data in tables.items()
        }
        written = run_concurrently(
            self.spark,
            {name: partial(self._write, name, write) for name, write in writes.items()},
        )
        write_marks = {
            key: value
            for write in writes.values()
            for key, value in write.marks.items()
        }
        return self._commit(written, write_marks | marks)

    def compacted(self, names: Iterable[str]) -> Tables:
        """Compact each of the given tables into a single folder and publish them as a new version."""
        layouts = {name: self.published[name] for name in names}
        return self.publish(
            {
                name: Write(self[name], day_column=old.day_column, format=old.format)
                for name, old in layouts.items()
            }
        )

    def publish_split(
        self,
        df: DataFrame,
        table_name: Column,
        columns_by_table: Mapping[str, Sequence[str]],
    ) -> Tables:
        """Replace several tables in one pass over ``df``, routing each row by the ``table_name`` expression."""
        path = self.new_folder("+".join(columns_by_table))
        df.withColumn("table_name", table_name).write.partitionBy("table_name").parquet(
            path
        )
        partitions = SharedPath(self.spark, path).names()
        written = {
            name: TableFiles(
                df.select(*columns).schema.jsonValue(),
                (
                    {f"{path}/table_name={name}": None}
                    if f"table_name={name}" in partitions
                    else {}
                ),
            )
            for name, columns in columns_by_table.items()
        }
        return self._commit(written, {})

    def new_folder(self, name: str) -> str:
        """Return a unique output path for ``name`` in the next version."""
        return f"{self.location}/{name}/v{self.version + 1}-{uuid.uuid4().hex[:12]}"

    def _landing_folders(self) -> list[str]:
        return list(dict.fromkeys([*self.origins, self.location]))

    def _landed(self, name: str) -> LandedTable | None:
        return next(
            filter(
                None,
                (
                    find_landed_table(self.spark, folder, name)
                    for folder in self._landing_folders()
                ),
            ),
            None,
        )

    def _read(self, name: str) -> DataFrame | None:
        if name not in self.published:
            landed = self._landed(name)
            return landed.read() if landed else None
        files = self.published[name]
        schema = StructType.fromJson(files.schema)
        reader = self.spark.read.format(files.format).schema(schema)
        if files.day_column and files.folders:
            partition_expr = f"concat('{files.day_column}=', `{files.day_column}`)"
            df = union_all(
                reader.load(path).where(
                    f"{partition_expr} IN ({', '.join(map(repr, days))})"
                )
                for path, days in files.folders.items()
            ).select(*schema.names)
        else:
            df = reader.load(files.paths())
        return self._with_upserts(df, files) if files.upserts else df

    def _with_upserts(self, df: DataFrame, files: TableFiles) -> DataFrame:
        """Merge on read. Only upserts are ranked; base rows are anti-joined, with no shuffle if upserts are small."""
        upserted = self.spark.read.schema(
            StructType.fromJson(files.schema).add(UPSERT_SEQUENCE_COLUMN, "integer")
        )
        upserted = upserted.parquet(*files.upserts)
        recency_rank = rank().over(
            Window.partitionBy(*files.keys).orderBy(desc(UPSERT_SEQUENCE_COLUMN))
        )
        latest = (
            upserted.withColumn("_age", recency_rank).where("_age = 1")
            if len(files.upserts) > 1
            else upserted
        )
        return (
            df.join(upserted, files.keys, "left_anti")
            .select(*df.columns)
            .union(latest.select(*df.columns))
        )

    def _write(self, name: str, write: Write) -> TableFiles:
        files = self.published.get(name)
        path = self.new_folder(name)
        # Landed tables are owned by the upstream producer, so they are copied on first write.
        can_reuse_files = files is not None and files.can_take(write)
        df, retained_folders = write.rows, (
            files.folders if can_reuse_files and write.mode != "replace" else {}
        )
        if write.mode == "upsert" and can_reuse_files:
            existing_df = self[name]
            if write.insert_only or set(existing_df.columns) - set(df.columns):
                # Materializing provides size statistics, so a small change set joins existing rows without a shuffle.
                df = build_upsert_rows(
                    existing_df, materialize(df), write.keys, write.insert_only
                )
            df.withColumn(
                UPSERT_SEQUENCE_COLUMN, lit(len(files.upserts))
            ).write.parquet(path)
            return replace(files, keys=list(write.keys), upserts=[*files.upserts, path])
        if write.mode in ("append", "upsert") and not can_reuse_files:
            existing_df = self.or_empty(name, df.schema)
            is_upsert = write.mode == "upsert"
            df = (
                upsert(existing_df, df, write.keys, write.insert_only)
                if is_upsert
                else existing_df.unionByName(df)
            )

        options, new_days = JSON_WRITE_OPTIONS if write.format == "json" else {}, None
        if write.day_column is None:
            df.write.save(path, write.format, **options)
        else:
            # Rebalancing sends each day to a single write task, but splits oversized partitions.
            writer = df.hint("rebalance", write.day_column).write.partitionBy(
                write.day_column
            )
            writer.save(path, write.format, **options)
            new_days = [
                day
                for day in SharedPath(self.spark, path).names()
                if day.startswith(f"{write.day_column}=")
            ]
        if write.mode == "replace_days":
            retained_folders = {
                folder: sorted(set(days) - set(new_days))
                for folder, days in retained_folders.items()
            }
        folders = {
            folder: days
            for folder, days in {**retained_folders, path: new_days}.items()
            if days != []
        }
        return TableFiles(
            df.schema.jsonValue(), folders, write.format, write.day_column
        )

    def _commit(self, written: dict[str, TableFiles], marks: dict[str, Any]) -> Tables:
        next_snapshot = replace(
            self,
            version=self.version + 1,
            published={**self.published, **written},
            marks={**self.marks, **marks},
        )
        manifest = {
            "published": {
                name: asdict(files) for name, files in next_snapshot.published.items()
            },
            "marks": next_snapshot.marks,
            "origins": next_snapshot.origins,
        }
        _manifest_path(self.spark, self.location, next_snapshot.version).write_once(
            json.dumps(manifest, indent=1)
        )
        return next_snapshot


def open_tables(
    spark: SparkSession, location: str | None, version: int | None = None
) -> Tables:
    """Open the latest or given version of the tables at ``location``, or an empty scratch location if it is None."""
    if location is None:
        return Tables(spark, new_scratch_path(spark))
    location = str(SharedPath(spark, location))
    if version is None:
        version = max(list_versions(spark, location), default=0)
    if version == 0:
        return Tables(spark, location)
    manifest = json.loads(_manifest_path(spark, location, version).read_text())
    published = {
        name: TableFiles(**files) for name, files in manifest["published"].items()
    }
    # Legacy manifests record a single origin under ``landing_folder``.
    origins = manifest.get(
        "origins", dict.fromkeys(filter(None, [manifest.get("landing_folder")]), 0)
    )
    return Tables(spark, location, version, published, manifest["marks"], origins)


def list_versions(spark: SparkSession, location: str) -> list[int]:
    """Return the version numbers published at ``location``, in ascending order."""
    names = SharedPath(spark, f"{location}/_versions").names()
    return [int(name.removesuffix(".json")) for name in names if name.endswith(".json")]


def _manifest_path(spark: SparkSession, location: str, version: int) -> SharedPath:
    return SharedPath(spark, f"{location}/_versions/{version:08d}.json")
