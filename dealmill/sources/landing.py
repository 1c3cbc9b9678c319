"""Supported landing zone layouts for tables delivered by a crawler or another upstream system.

``<table>.parquet``
    A Parquet file or folder.
``<table>.jsonl``
    A JSON Lines file or folder, optionally partitioned as ``run_id=<run>``.
``<table>.raw/run_id=<run>/<number>-<HTTP status>.json``
    For feed pages and detail responses: one file per request, containing the raw, possibly multiline, response body.
    ``<number>`` is the page number or response id, and the file's modification time is the fetch time.
    A timed-out request is named ``<number>-timeout.json`` and contains a newline, because Spark skips empty files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, expr, lit, regexp_extract, unix_micros, when
from pyspark.sql.streaming import DataStreamReader

from dealmill.schemas import TABLE_SCHEMAS, TIME, to_ddl
from dealmill.sources.files import SharedPath

LAYOUTS = ("parquet", "jsonl", "raw")

# By default, Spark writes JSON timestamps with only millisecond precision.
JSON_WRITE_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "ignoreNullFields": "false",
}

_NUMBER_COLUMN = {"feed_pages": "page", "offer_responses": "response_id"}
_RAW_FILENAME_PATTERN = r"\A(\d+)-(\w+)\.json\z"


@dataclass(frozen=True)
class LandedTable:
    """A table with a declared schema, stored at ``path`` in one of the ``LAYOUTS``."""

    spark: SparkSession
    name: str
    path: str
    layout: str

    def read(self) -> DataFrame:
        return self._load(self.spark.read, self.path)

    def stream(self, files_per_increment: int | None = None) -> DataFrame:
        """Read the files as a stream, oldest first."""
        reader = self.spark.readStream
        if files_per_increment:
            reader = reader.option("maxFilesPerTrigger", files_per_increment)
        # A file stream requires a folder or a glob, so a single file is passed as a glob that matches only that file.
        folder, _, file_name = self.path.rpartition("/")
        is_file = SharedPath(self.spark, self.path).is_file()
        return self._load(reader, f"{folder}/{{{file_name}}}" if is_file else self.path)

    def _load(self, reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
        columns = TABLE_SCHEMAS[self.name]
        if self.layout == "parquet":
            df = reader.schema(to_ddl(columns)).parquet(path)
        elif self.layout == "jsonl":
            df = reader.schema(to_ddl(columns)).json(path, mode="FAILFAST")
        else:
            files = reader.schema("value string, run_id bigint").text(
                path, wholetext=True, pathGlobFilter="*.json"
            )
            df = _parse_raw_request_files(files, _NUMBER_COLUMN[self.name], columns)
        return df if df.columns == list(columns) else df.select(*columns)


def find_landed_table(
    spark: SparkSession, folder: str, name: str
) -> LandedTable | None:
    """Return table ``name`` from ``folder`` in the first layout found, or None if there is none."""
    for layout in LAYOUTS if name in TABLE_SCHEMAS else ():
        path = f"{folder}/{name}.{layout}"
        if SharedPath(spark, path).exists():
            return LandedTable(spark, name, path, layout)
    return None


def list_landed_tables(spark: SparkSession, folder: str) -> set[str]:
    """Return the names of the landed tables in ``folder``."""
    file_names = set(SharedPath(spark, folder).names())
    return {
        name
        for name in TABLE_SCHEMAS
        for layout in LAYOUTS
        if f"{name}.{layout}" in file_names
    }


def land_requests(requests: DataFrame, folder: str, name: str) -> None:
    """Append requests to ``<name>.jsonl`` in ``folder``, partitioned by run. Large runs span multiple files."""
    existing_table = find_landed_table(requests.sparkSession, folder, name)
    if existing_table and existing_table.layout != "jsonl":
        raise ValueError(
            f"{existing_table.path} exists, and a folder holds each table in one layout only."
        )
    writer = (
        requests.hint("rebalance", "run_id")
        .write.partitionBy("run_id")
        .options(**JSON_WRITE_OPTIONS)
    )
    writer.json(f"{folder}/{name}.jsonl", mode="append")


def _parse_raw_request_files(
    files: DataFrame, number_column: str, columns: dict[str, str]
) -> DataFrame:
    file_name = col("_metadata.file_name")
    status = regexp_extract(file_name, _RAW_FILENAME_PATTERN, 2).try_cast("int")
    mtime_micros = unix_micros("_metadata.file_modification_time")
    return files.select(
        "run_id",
        regexp_extract(file_name, _RAW_FILENAME_PATTERN, 1)
        .cast(columns[number_column])
        .alias(number_column),
        (
            lit("1970-01-01").cast(TIME)
            + mtime_micros * expr("INTERVAL '0.000001' SECOND")
        ).alias("fetched_at"),
        status.alias("http_status"),
        when(status.isNotNull(), col("value")).alias("body"),
    )
