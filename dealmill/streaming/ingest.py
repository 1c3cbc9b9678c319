"""Streaming version of the load job. See ``runner`` for the parameters common to all streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from dealmill.functions.offers import ITEM_COLUMNS
from dealmill.plans.catalog.load import plan_load
from dealmill.plans.catalog.merge import catalog_to_load
from dealmill.sources.scratch import materialize
from dealmill.sources.tables import Tables, Write, open_tables
from dealmill.streaming.runner import run_stream

LEDGER_TABLE = "loaded_responses"


def incremental_ingest(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_increment: int | None = None,
    interval: str | None = None,
    catalog: str | None = None,
) -> DataFrame:
    """Merge each newly landed crawl run into all seven catalog tables at ``output``, and return the items.

    The stream only detects new responses. Their runs are then loaded in full and in order, so the result does not
    depend on file or micro-batch boundaries. Feed pages must land first. Late responses for an already processed run
    cause that run and all later runs to be reloaded. If ``output`` has no catalog yet, the stream starts from the one
    at ``catalog``, which defaults to ``source``. Items not in that initial catalog have a null ``stored_id``.
    """
    source_tables = open_tables(spark, source)
    initial_catalog = open_tables(spark, catalog or source)

    def load_batch(batch_df: DataFrame, target: Tables) -> dict[str, Write]:
        ledger = target.or_empty(LEDGER_TABLE, batch_df.schema)
        new_responses = _filter_new_responses(batch_df, ledger)
        first_run, last_run = new_responses.agg(
            F.min("run_id"), F.max("run_id")
        ).first()
        if last_run is None and LEDGER_TABLE in target:
            return {}
        run_filter = col("run_id") <= lit(last_run)
        last_loaded_run = target.marks.get("last_loaded_run")
        if last_loaded_run is not None:
            last_run = max(last_run, last_loaded_run)
            # The run range is pushed down to the scans, so completed runs are not read again.
            run_filter = col("run_id").between(
                min(first_run, last_loaded_run + 1), last_run
            )
        # Materialize before the load lists its files, so that a response landing in between is not marked as loaded.
        responses = materialize(
            source_tables["offer_responses"].where(run_filter).select(*batch_df.columns)
        )
        ledger_write = Write(
            _filter_new_responses(responses, ledger),
            "append",
            marks={"last_loaded_run": last_run},
        )
        return {
            **plan_load(target, source_tables, run_filter)[1],
            LEDGER_TABLE: ledger_write,
        }

    stream = source_tables.stream("offer_responses", files_per_increment).select(
        "run_id", "response_id"
    )
    loaded = run_stream(
        "ingest",
        stream,
        load_batch,
        catalog_to_load(spark, initial_catalog.location, output),
        interval,
    )
    is_existing_item = (
        col("id") <= initial_catalog.or_empty("catalog_items").agg(F.max("id")).scalar()
    )
    return loaded["catalog_items"].select(
        when(is_existing_item, col("id")).alias("stored_id"), *ITEM_COLUMNS
    )


def _filter_new_responses(responses: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the distinct responses not in the ledger. The ledger is semi-joined first to avoid shuffling it."""
    already_loaded = ledger.join(responses, responses.columns, "left_semi")
    return responses.distinct().join(already_loaded, responses.columns, "left_anti")
