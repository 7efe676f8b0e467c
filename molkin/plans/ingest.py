"""Load landed API pages into tables of string columns, and profile their offset coverage and fields."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from molkin import limits
from molkin.files import Written
from molkin.frames import quoted, select_text_columns
from molkin.functions.evaluation import let, evaluate_once
from molkin.functions.json_text import is_nested, restore_literals
from molkin.operators.latest import latest
from molkin.operators.ranking import with_running_totals
from molkin.operators.skew import (
    broadcast_or_salted_join,
    salted_join,
    repartition_if_small,
)
from molkin.operators.staging import stage, stage_measured
from molkin.registry import job
from molkin.schemas import LOOKUP_FIELDS, MOLECULE_FIELDS
from molkin.session import run_concurrently
from molkin.sources import pages
from molkin.sources.tables import (
    has_table,
    read_table,
    read_table_or_empty,
    reflect_table,
    report_skipped_files,
)
from molkin.sources.warehouse import Table, Warehouse

_LOAD_COLUMNS = ("load_seq", "loaded_at")
_IS_MISSING = "not is_good and loaded_fetch_id is null"
_IS_REVISION = "is_good and loaded_fetch_id is not null"


class _NewPages(NamedTuple):
    """The best new response per page (latest valid, else latest), without its body, and the parsed records."""

    best: Written
    records: DataFrame

    def write(
        self, df: DataFrame, table: Table, warehouse: Warehouse, step: str
    ) -> None:
        """Append ``df`` to the table, replacing the existing rows of any revised pages."""
        if self.best.measures["n_revised"]:
            revised_pages = stage_measured(
                self.best.rows.filter(_IS_REVISION).select("page_offset")
            )
            table.revise(revised_pages, "page_offset", df)
        else:
            table.append(df)
        warehouse.report(step, **self.best.measures)


def load_endpoint(
    responses: DataFrame, warehouse: Warehouse, endpoint: str
) -> DataFrame:
    """Incrementally load each page's latest valid response into the endpoint's table, and return the table.

    The table has one string column per key seen so far. Responses no newer than those already loaded
    are skipped before parsing. New pages are appended, and a revised page rewrites only the file that
    held it. Pages that still have no valid response are quarantined.
    """
    table = warehouse.table(endpoint)
    existing = table.read() if table.exists() else None
    new_pages = _parse_new_pages(responses, endpoint, existing)

    def write_records() -> None:
        known_columns = [
            *MOLECULE_FIELDS,
            *LOOKUP_FIELDS,
            *(existing.columns if existing else []),
        ]
        df = pages.extract_string_columns(
            new_pages.records,
            pages.infer_field_names(new_pages.records),
            pages.LINEAGE_COLUMNS,
            known_columns,
        )
        new_pages.write(df, table, warehouse, f"load_{endpoint}")

    failed = new_pages.best.rows.filter(_IS_MISSING)
    failed = failed.select(
        "page_offset", "page_limit", "fetch_id", "attempt", "http_status"
    )
    run_concurrently(
        warehouse.spark,
        write_records,
        lambda: warehouse.quarantine(f"{endpoint}_pages").replace(failed),
    )
    return table.read()


def load_and_reload(
    initial_responses: DataFrame, responses: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Load both endpoints from ``initial_responses``, update them from ``responses``, and classify each record.

    Returns the union of both tables. ``action`` is "kept" for a record from the first load, "replaced" if the
    second revised its page, and "added" if its page had no valid response before.
    """

    def reload_endpoint(endpoint: str, fields: Sequence[str]) -> DataFrame:
        load_endpoint(initial_responses, warehouse, endpoint)
        attempted = (
            initial_responses.filter(F.col("endpoint") == endpoint)
            .groupBy("page_offset")
            .agg(F.max("fetch_id").alias("last"))
        )
        loaded = attempted.join(
            warehouse.quarantine(f"{endpoint}_pages").read(), "page_offset", "left_anti"
        )
        records = select_text_columns(
            load_endpoint(responses, warehouse, endpoint), pages.LINEAGE_COLUMNS, fields
        )
        action = F.expr(
            "case when last is null then 'added' when fetch_id > last then 'replaced' else 'kept' end"
        )
        return broadcast_or_salted_join(
            records, stage_measured(loaded), "page_offset", "left"
        ).select(
            F.lit(endpoint).alias("endpoint"),
            "page_offset",
            "record_no",
            "fetch_id",
            action.alias("action"),
            *fields,
        )

    molecules, lookups = run_concurrently(
        warehouse.spark,
        lambda: reload_endpoint("molecule", MOLECULE_FIELDS),
        lambda: reload_endpoint("id_lookup", LOOKUP_FIELDS),
    )
    return molecules.unionByName(lookups, allowMissingColumns=True)


def with_load_seq(records: DataFrame, last_seq: int = 0) -> DataFrame:
    """Add a unique ``load_seq`` above ``last_seq`` that increases with page offset and record number, without a sort."""
    min_offset, max_record_no = records.agg(
        F.min("page_offset"), F.max("record_no")
    ).first()
    position = (F.col("page_offset") - (min_offset or 0)) * (
        max_record_no or 0
    ) + F.col("record_no")
    return records.withColumn("load_seq", position + last_seq)


def append_page_records(
    responses: DataFrame, raw: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Append molecule pages to the raw table, initialising it from ``raw`` if needed, and return the table.

    New keys become new columns. A previously appended page is replaced if it has a newer valid response.
    """
    table = warehouse.table("molecule_raw")
    if table.exists():
        existing = table.read()
        new_pages = _parse_new_pages(
            responses, "molecule", existing if "fetch_id" in existing.columns else None
        )
    else:
        existing, new_pages = run_concurrently(
            warehouse.spark,
            lambda: table.replace(raw).rows,
            lambda: _parse_new_pages(responses, "molecule", None),
        )
    records = new_pages.records.withColumnRenamed("fetched_at", "loaded_at")
    fields, sequenced = run_concurrently(
        warehouse.spark,
        lambda: pages.infer_field_names(records),
        lambda: with_load_seq(records, existing.agg(F.max("load_seq")).first()[0] or 0),
    )
    df = pages.extract_string_columns(
        sequenced, fields, [*_LOAD_COLUMNS, *pages.LINEAGE_COLUMNS], existing.columns
    )
    new_pages.write(df, table, warehouse, "append_page_records")
    return table.read()


def profile_column_completeness(
    df: DataFrame, previous_columns: list[str]
) -> DataFrame:
    """Return the non-null and null counts for each data column of a raw table, and whether the column is new."""
    fields = {
        name: pages.get_source_field(df, name)
        for name in df.columns
        if name not in pages.LINEAGE_COLUMNS
    }
    columns = [name for name, field in fields.items() if field not in _LOAD_COLUMNS]

    def build_column_stats(name: str) -> Column:
        n_non_null = F.count(quoted(name))
        return F.struct(
            F.lit(fields[name]).alias("column_name"),
            F.lit(name not in previous_columns).alias("is_new"),
            n_non_null.alias("n_filled"),
            (F.count("*") - n_non_null).alias("n_null"),
        )

    return df.agg(F.array(*map(build_column_stats, columns)).alias("columns")).select(
        F.inline("columns")
    )


def find_offset_gaps(responses: DataFrame) -> DataFrame:
    """Find each endpoint's maximal offset ranges that no valid response covers, and count the failures in each.

    Uses a sweep line in which each valid response opens and closes an interval. An offset is uncovered
    where the running totals of opens and closes are equal, and that total identifies its gap. A sentinel
    interval opens past the last offset to terminate the final gap.
    """

    def make_event(
        offset: Column, opens: int = 0, closes: int = 0, fails: int = 0
    ) -> Column:
        counts = {"opens": opens, "closes": closes, "fails": fails}
        return F.struct(
            offset.cast("bigint").alias("offset"),
            *(F.lit(n).alias(name) for name, n in counts.items()),
        )

    start = F.col("page_offset")
    end = F.col("page_offset") + F.col("page_limit")
    is_valid = F.col("is_good")
    has_range = (F.col("page_limit") > 0) & (end > 0)
    interval = F.array(
        make_event(F.greatest(start, F.lit(0)), opens=1), make_event(end, closes=1)
    )
    response_events = F.when(is_valid & has_range, interval).when(
        ~is_valid & (start >= 0), F.array(make_event(start, fails=1))
    )
    validated = repartition_if_small(responses, "fetch_id").withColumn(
        "is_good", evaluate_once(pages.count_elements().isNotNull())
    )
    end_offsets = (
        responses.filter(has_range).groupBy("endpoint").agg(F.max(end).alias("end"))
    )
    events = (
        validated.select("endpoint", F.inline(response_events))
        .union(
            end_offsets.select(
                "endpoint",
                F.inline(
                    F.array(make_event(F.lit(0)), make_event(F.col("end"), opens=1))
                ),
            )
        )
        .groupBy("endpoint", "offset")
        .agg(*(F.sum(name).alias(name) for name in ("opens", "closes", "fails")))
    )
    is_uncovered = F.col("opened") == F.col("closed")
    return (
        with_running_totals(
            events, ["endpoint"], "offset", opened="opens", closed="closes"
        )
        .groupBy("endpoint", (F.col("opened") - F.col("opens")).alias("run"))
        .agg(
            F.min(F.when(is_uncovered, F.col("offset"))).alias("first_offset"),
            F.max(F.when(F.col("opens") > 0, F.col("offset") - 1)).alias("last_offset"),
            F.sum(F.when(is_uncovered, F.col("fails"))).alias("n_failed"),
        )
        .filter("first_offset <= last_offset")
        .drop("run")
    )


def profile_fields(responses: DataFrame) -> DataFrame:
    """Count present, absent, null and nested values per endpoint and key, using each page's latest valid response."""
    newest_first = Window.partitionBy("endpoint", "page_offset").orderBy(
        F.desc("fetch_id")
    )
    counts = stage(
        _count_keys_per_response(responses)
        .withColumn("age", F.rank().over(newest_first))
        .filter("age = 1 and n_present > 0")
        .groupBy("endpoint", "field")
        .agg(
            *(F.sum(name).alias(name) for name in ("n_present", "n_null", "n_nested")),
            F.min(F.struct("page_offset", "first_place")).alias("first_seen"),
        )
    )
    totals = counts.filter("field is null").selectExpr(
        "endpoint", "n_present as n_records", "first_seen as start"
    )
    return salted_join(
        counts.filter("field is not null"), totals, "endpoint"
    ).selectExpr(
        "endpoint",
        "field",
        "n_present",
        "n_records - n_present as n_absent",
        "n_null",
        "n_nested",
        "first_seen = start as in_first_record",
    )


def _count_keys_per_response(responses: DataFrame) -> DataFrame:
    """Count keys per valid response, aggregating within the partition that holds its body.

    The row with a null ``field`` holds the record count, and is present even if that count is zero.
    """

    def deduplicate_keys(record_map: Column) -> Column:
        def is_last_occurrence(entry: Column, index: Column) -> Column:
            return ~F.array_contains(
                F.slice(F.map_keys(record_map), index + 2, F.size(record_map)),
                entry["key"],
            )

        return F.filter(F.map_entries(record_map), is_last_occurrence)

    entries = let(
        F.from_json(F.coalesce("record", F.lit("{}")), "map<string,string>"),
        deduplicate_keys,
    )
    return (
        pages.with_elements(repartition_if_small(responses, "fetch_id"))
        .filter("elements is not null")
        .select(
            "*",
            F.posexplode_outer(F.filter("elements", pages.is_record)).alias(
                "place", "record"
            ),
        )
        .select("*", F.inline(F.concat(entries, F.array(F.lit(None)))))
        .groupBy(
            "endpoint",
            "page_offset",
            "fetch_id",
            restore_literals(F.col("key")).alias("field"),
        )
        .agg(
            F.count("record").alias("n_present"),
            F.count_if(F.col("value").isNull()).alias("n_null"),
            F.count_if(is_nested(F.col("value"))).alias("n_nested"),
            F.min("place").alias("first_place"),
        )
    )


def _parse_new_pages(
    responses: DataFrame, endpoint: str, existing: DataFrame | None
) -> _NewPages:
    """Parse the responses newer than those in ``existing``, and keep the latest per page, preferring valid ones.

    Deduplication runs on the metadata columns only, to avoid shuffling the parsed bodies. These are then
    filtered by a semi join on the selected responses or, if there are many, an anti join on the few superseded ones.
    """
    candidates = responses.filter(F.col("endpoint") == endpoint)
    if existing is None:
        candidates = candidates.withColumn(
            "loaded_fetch_id", F.lit(None).cast("bigint")
        )
    else:
        loaded = stage_measured(
            existing.groupBy("page_offset").agg(
                F.max("fetch_id").alias("loaded_fetch_id")
            )
        )
        candidates = broadcast_or_salted_join(
            candidates, loaded, "page_offset", "left"
        ).filter("coalesce(fetch_id > loaded_fetch_id, true)")
    parsed = pages.with_elements(repartition_if_small(candidates, "page_offset")).drop(
        "body"
    )
    id_and_size = {
        "response": F.monotonically_increasing_id(),
        "size": F.array_size(F.filter("elements", pages.is_record)),
    }
    parsed = stage(parsed.withColumns(id_and_size))

    metadata = parsed.drop("elements").withColumn("is_good", F.col("size").isNotNull())
    best = stage_measured(
        latest(metadata, ["page_offset"], "is_good", "fetch_id"),
        n_records=F.zeroifnull(F.sum("size")),
        n_pages=F.count_if("is_good"),
        n_added=F.count_if(F.expr("is_good and loaded_fetch_id is null")),
        n_revised=F.count_if(F.expr(_IS_REVISION)),
        n_failed_pages=F.count_if(F.expr(_IS_MISSING)),
    )
    if best.n_rows <= limits.KEY_ROWS.of(responses.sparkSession):
        selected = broadcast_or_salted_join(parsed, best, "response", "left_semi")
    else:
        superseded = (
            metadata.filter("is_good")
            .join(best.rows, "response", "left_anti")
            .select("response")
        )
        selected = broadcast_or_salted_join(
            parsed, stage_measured(superseded), "response", "left_anti"
        )
    return _NewPages(best, pages.explode_records(selected))


def _ingest_endpoint(
    spark: SparkSession, data_dir: str, output_dir: str | None, endpoint: str
) -> DataFrame:
    warehouse = Warehouse(spark, output_dir)
    report_skipped_files(data_dir, "api_pages", warehouse)
    return load_endpoint(read_table(spark, data_dir, "api_pages"), warehouse, endpoint)


@job
def ingest_molecules(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    endpoint: str = "molecule",
) -> DataFrame:
    """Ingest the API's molecule responses into a table of string columns, without loading a page twice.

    Returns one row per record, keyed by ``page_offset`` and ``record_no``. Values are stored as the API
    returned them, so that nothing is lost before extraction casts them.
    """
    return select_text_columns(
        _ingest_endpoint(spark, data_dir, output_dir, endpoint),
        ["page_offset", "record_no"],
        MOLECULE_FIELDS,
    )


@job
def ingest_id_lookup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    endpoint: str = "id_lookup",
) -> DataFrame:
    """Ingest the API's id lookup responses into a table of string columns, without loading a page twice.

    Returns one row per record, keyed by ``page_offset`` and ``record_no``. An empty or missing page
    does not stop the load.
    """
    return select_text_columns(
        _ingest_endpoint(spark, data_dir, output_dir, endpoint),
        ["page_offset", "record_no"],
        LOOKUP_FIELDS,
    )


@job
def append_ragged_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append molecule records to the raw table, evolving its schema with a column for each new key.

    Returns one row per data column with its non-null and null counts, which makes schema drift in the
    API easy to spot.
    """
    reader = (
        reflect_table
        if has_table(spark, data_dir, "molecule_raw")
        else read_table_or_empty
    )
    raw = reader(spark, data_dir, "molecule_raw")
    warehouse = Warehouse(spark, output_dir)
    report_skipped_files(data_dir, "api_pages", warehouse)
    return profile_column_completeness(
        append_page_records(read_table(spark, data_dir, "api_pages"), raw, warehouse),
        raw.columns,
    )


@job
def missing_page_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the offset ranges that have no valid response and still need to be fetched.

    Both bounds are inclusive. ``n_failed`` distinguishes a page that keeps failing from one that was
    never requested.
    """
    return find_offset_gaps(read_table(spark, data_dir, "api_pages"))


@job
def page_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each record key is present, absent, null or nested, per endpoint.

    ``in_first_record`` is false for the keys that a schema inferred from the first record would miss.
    """
    return profile_fields(read_table(spark, data_dir, "api_pages"))
