"""Streaming ingestion of web service responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from molkin.frames import create_empty_df
from molkin.functions.evaluation import evaluate_once
from molkin.functions.json_text import restore_literals, get_string_member
from molkin.operators.skew import repartition_if_small
from molkin.operators.staging import stage
from molkin.registry import job
from molkin.schemas import INPUT_TABLES
from molkin.session import run_concurrently
from molkin.sources import pages
from molkin.sources.score_files import file_key
from molkin.sources.tables import report_skipped_files, stream_table
from molkin.sources.warehouse import Warehouse
from molkin.streaming.runner import run_available_now, refresh_aggregate, foreach_batch

_RECORDS_TABLE = "landed_records"


def landed_records(parsed: DataFrame) -> DataFrame:
    """Explode successful responses from `pages.with_elements` into one row per record, with its id and JSON text."""
    record = F.col("record")
    molecule_id, entity_id = (
        get_string_member(record, pages.ID_FIELDS[endpoint])
        for endpoint in ("molecule", "id_lookup")
    )
    return (
        pages.explode_records(parsed)
        .withColumn("record", restore_literals(record))
        .select(
            "fetch_id",
            "record_no",
            "endpoint",
            "page_offset",
            F.when(F.col("endpoint") == "molecule", molecule_id)
            .otherwise(entity_id)
            .alias("record_id"),
            F.size(F.array_distinct(F.json_object_keys(record))).alias("n_fields"),
            record,
        )
    )


def build_records_writer(
    responses: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Build a writer that appends records to their endpoint's table and quarantines failed responses."""

    def ingest_batch(batch: DataFrame, _: int, batch_warehouse: Warehouse) -> None:
        # Keep the body only for failed responses, which are written to quarantine.
        failed_body = F.when(F.col("elements").isNull(), F.col("body"))
        parsed = stage(
            pages.with_elements(repartition_if_small(batch, "fetch_id")).withColumn(
                "body", failed_body
            )
        )
        run_concurrently(
            batch_warehouse.spark,
            lambda: batch_warehouse.quarantine("responses").append(
                parsed.filter("elements is null").drop("elements")
            ),
            lambda: batch_warehouse.table(_RECORDS_TABLE).append(
                landed_records(parsed), subfolder=file_key(F.col("endpoint"))
            ),
        )

    return foreach_batch(responses, warehouse, _RECORDS_TABLE, ingest_batch)


def read_landed_records(warehouse: Warehouse, endpoint: str | None = None) -> DataFrame:
    """Read the records written by `build_records_writer`, for all endpoints or only from the files of ``endpoint``."""
    empty_df = landed_records(
        pages.with_elements(create_empty_df(warehouse.spark, INPUT_TABLES["api_pages"]))
    )
    records = warehouse.table(_RECORDS_TABLE).read_or(empty_df)
    return (
        records if endpoint is None else records.filter(F.col("endpoint") == endpoint)
    )


def aggregate_hourly_progress(responses: DataFrame) -> DataFrame:
    """Count responses, retries, failures and records per endpoint and UTC hour, regardless of the session time zone."""
    return (
        responses.withColumn("n_elements", evaluate_once(pages.count_elements()))
        .groupBy(
            "endpoint", F.window("fetched_at", "1 hour")["start"].alias("hour_start")
        )
        .agg(
            F.count("*").alias("n_responses"),
            F.count_if(F.col("attempt") > 1).alias("n_retries"),
            F.count_if(F.col("n_elements").isNull()).alias("n_failed"),
            F.sum(F.zeroifnull("n_elements")).alias("n_records"),
        )
    )


@job
def stream_ingest_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the records of newly landed responses to one table per endpoint.

    Returns all records so far as JSON text, with their id and origin. A page that was fetched twice
    appears under both fetch ids.
    """
    warehouse = Warehouse(spark, output_dir)
    run_available_now(
        build_records_writer(stream_table(spark, data_dir, "api_pages"), warehouse)
    )
    report_skipped_files(data_dir, "api_pages", warehouse)
    return read_landed_records(warehouse)


@job
def stream_fetch_progress(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain hourly counts per endpoint to monitor a running download.

    Late-arriving responses are still counted in the hour in which they were fetched.
    """
    progress = aggregate_hourly_progress(stream_table(spark, data_dir, "api_pages"))
    return refresh_aggregate(
        progress,
        Warehouse(spark, output_dir),
        "fetch_progress",
        ["endpoint", "hour_start"],
    )
