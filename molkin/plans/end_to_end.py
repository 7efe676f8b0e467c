"""End-to-end pipelines, from raw inputs to the mart and its views."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from molkin.frames import compute_rows_digest, create_empty_df, select_text_columns
from molkin.operators.scoring import find_nearest_targets
from molkin.plans.dictionary import DICTIONARY, merge_dictionary
from molkin.plans.extraction import PROPERTIES, STRUCTURES, TARGETS, extract
from molkin.plans.fingerprinting import (
    DEFAULT_METHOD,
    as_targets,
    get_fingerprint_table,
    write_fingerprint_files,
)
from molkin.plans.ingest import load_endpoint, with_load_seq
from molkin.plans.input_search import (
    get_input_sources,
    prepare_uploads,
    quarantine_uploads,
)
from molkin.plans.mart import FACTS, Mart, build_mart, register_views, read_mart
from molkin.plans.probe_search import read_probes_and_targets
from molkin.plans.score_lists import TOP_LISTS, as_similarities, write_top_lists
from molkin.registry import job
from molkin.schemas import INPUT_TABLES, MOLECULE_FIELDS, TIE_FLAG
from molkin.session import run_concurrently
from molkin.sources.tables import read_tables
from molkin.sources.warehouse import Table, Warehouse

_INPUTS_TABLE = "input_fingerprints"


def run_all_stages(
    responses: DataFrame,
    files: DataFrame,
    warehouse: Warehouse,
    method: str = DEFAULT_METHOD,
) -> DataFrame:
    """Ingest, extract, fingerprint, search and build the mart; return one summary row per input.

    Every table is tagged with a digest of the inputs that it depends on, and a stage is skipped if
    its tables already have the current tag. An interrupted run therefore resumes where it stopped,
    and new uploads alone do not trigger a rebuild of the library.
    """
    pages_tag, files_tag = run_concurrently(
        warehouse.spark,
        # Landed responses are immutable, so hash the id instead of the body.
        lambda: f"{method}_{compute_rows_digest(responses, 'fetch_id', 'fetched_at', 'endpoint', 'page_offset')}",
        lambda: f"{method}_{compute_rows_digest(files, 'file_name', 'content')}",
    )
    run_concurrently(
        warehouse.spark,
        lambda: _build_library_from_pages(
            responses, warehouse.tagged(pages_tag), method
        ),
        lambda: _ingest(responses, warehouse.tagged(pages_tag), "id_lookup"),
        lambda: _build_inputs_from_files(files, warehouse.tagged(files_tag), method),
    )
    _search_and_build_mart(warehouse.tagged(f"{pages_tag}_{files_tag}"), method)
    return _build_summary(
        warehouse.table(TOP_LISTS).read(),
        warehouse.table(PROPERTIES.table).read(),
        read_mart(warehouse),
    )


def _are_up_to_date(*tables: Table) -> bool:
    return all(table.last_tag() == table.tag for table in tables)


def _ingest(responses: DataFrame, warehouse: Warehouse, endpoint: str) -> None:
    if not _are_up_to_date(
        warehouse.table(endpoint), warehouse.quarantine(f"{endpoint}_pages")
    ):
        load_endpoint(responses, warehouse, endpoint)


def _build_library_from_pages(
    responses: DataFrame, warehouse: Warehouse, method: str
) -> None:
    _ingest(responses, warehouse, "molecule")
    extracted_tables = map(
        warehouse.table, (STRUCTURES.table, PROPERTIES.table, DICTIONARY)
    )
    if not _are_up_to_date(*extracted_tables, warehouse.quarantine("molecule_raw")):
        _extract_ingested(warehouse)
    if not _are_up_to_date(get_fingerprint_table(warehouse, method)):
        write_fingerprint_files(
            warehouse.table(STRUCTURES.table).read(), warehouse, method
        )


def _extract_ingested(warehouse: Warehouse) -> None:
    spark = warehouse.spark
    raw = select_text_columns(
        with_load_seq(warehouse.table("molecule").read()), ["load_seq"], MOLECULE_FIELDS
    )
    empty_tables = {
        target.table: create_empty_df(spark, INPUT_TABLES[target.table])
        for target in TARGETS
    }
    dictionary = merge_dictionary(create_empty_df(spark, INPUT_TABLES[DICTIONARY]), raw)
    run_concurrently(
        spark,
        lambda: extract(raw, empty_tables, warehouse),
        lambda: warehouse.table(DICTIONARY).replace(dictionary),
    )


def _build_inputs_from_files(
    files: DataFrame, warehouse: Warehouse, method: str
) -> None:
    if not _are_up_to_date(warehouse.table(_INPUTS_TABLE)):
        uploads = prepare_uploads(files, warehouse, method)
        quarantine_uploads(uploads, warehouse)
        warehouse.table(_INPUTS_TABLE).replace(get_input_sources(uploads))


def _search_and_build_mart(warehouse: Warehouse, method: str) -> None:
    if not _are_up_to_date(warehouse.table(TOP_LISTS)):
        targets = as_targets(get_fingerprint_table(warehouse, method).read())
        write_top_lists(
            find_nearest_targets(warehouse.table(_INPUTS_TABLE).read(), targets),
            warehouse,
        )
    if not _are_up_to_date(warehouse.table(FACTS)):
        build_mart(
            *(
                warehouse.table(name).read()
                for name in (TOP_LISTS, PROPERTIES.table, DICTIONARY)
            ),
            warehouse,
        )


def _build_summary(
    top_lists: DataFrame, properties: DataFrame, mart: Mart
) -> DataFrame:
    origin_id = F.col("source_id").alias("origin_molecule_id")
    means, differences = register_views(top_lists, properties)
    return (
        top_lists.groupBy(origin_id)
        .agg(F.count("*").alias("n_listed"))
        .join(
            mart.facts_with().groupBy(origin_id).agg(F.count("*").alias("n_facts")),
            "origin_molecule_id",
            "left",
        )
        .join(means, "origin_molecule_id")
        .join(differences, "origin_molecule_id", "left")
        .fillna({"n_facts": 0})
    )


@job
def pages_to_mart(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    method: str = DEFAULT_METHOD,
) -> DataFrame:
    """Build the whole warehouse from API responses and uploads alone, in one resumable run.

    Returns, per uploaded name, the listed target count, the fact count and the values from both views.
    """
    responses, files = read_tables(spark, data_dir, "api_pages", "input_files")
    return run_all_stages(responses, files, Warehouse(spark, output_dir), method)


@job
def probes_to_mart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Search the stored fingerprints for the probes' nearest targets and build a mart from the results.

    Returns the written facts with the source and target ``alogp`` and the target's type. Lists are
    truncated before unknown molecules are dropped.
    """
    properties, dictionary = read_tables(
        spark, data_dir, "compound_properties", "molecule_dictionary"
    )
    warehouse = Warehouse(spark, output_dir)
    top_lists = as_similarities(
        write_top_lists(
            find_nearest_targets(*read_probes_and_targets(spark, data_dir)), warehouse
        )
    )
    facts = build_mart(top_lists, properties, dictionary, warehouse).facts_with(
        "alogp", "molecule_type"
    )
    register_views(top_lists, properties)
    attributes = "source_alogp", "target_alogp", "target_molecule_type"
    return facts.select(
        "source_id", "target_id", "tanimoto_similarity", TIE_FLAG, *attributes
    )
