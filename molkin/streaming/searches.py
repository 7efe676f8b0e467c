"""Incrementally update search results as fingerprint chunks and uploaded files arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from molkin.frames import create_local_df
from molkin.functions.bits import CLOSE_ANALOGUE_THRESHOLD
from molkin.operators.latest import latest
from molkin.operators.ranking import TOP_TEN, score_desc_order, top_n_per_group, top_k
from molkin.operators.scoring import (
    partial_top_k,
    compare,
    find_nearest_targets,
    tanimoto_filter,
)
from molkin.operators.staging import stage, stage_measured
from molkin.plans.fingerprinting import (
    DEFAULT_METHOD,
    as_targets,
    with_packed_fingerprint,
    get_latest_fingerprints,
    materialise_library,
)
from molkin.plans.input_search import (
    prepare_uploads,
    find_upload_issues,
    select_valid_records,
)
from molkin.plans.probe_search import get_probe_sources
from molkin.registry import job
from molkin.schemas import TIE_FLAG
from molkin.session import run_concurrently
from molkin.sources.tables import read_table, report_skipped_files, stream_table
from molkin.sources.warehouse import Table, Warehouse
from molkin.streaming.runner import run_available_now, foreach_batch

_PROBE_LISTS_TABLE = "live_probe_lists"
_ALERTS_TABLE = "similarity_alerts"
_UPLOAD_MATCHES_TABLE = "upload_answers"

_SCHEMAS = {
    _PROBE_LISTS_TABLE: "source_id string, target_id string, score double",
    _ALERTS_TABLE: "source_id string, molecule_id string, chunk_no bigint, written_at timestamp, score double",
    _UPLOAD_MATCHES_TABLE: "file_name string, record_no int, molecule_name string, "
    f"target_id string, score double, rank int, {TIE_FLAG} boolean",
}


def build_probe_lists_writer(
    fingerprints: DataFrame, sources: DataFrame, warehouse: Warehouse, k: int = TOP_TEN
) -> DataStreamWriter:
    """Build a writer that maintains the top ``k`` targets for a fixed set of ``sources``, plus one to detect ties.

    Usually only changed fingerprints are scored and merged into the lists. If a listed target changes,
    any molecule could replace it, so only the affected sources are rescored against the full library.
    """
    sources = _validate_sources_unchanged(sources, warehouse.table("live_probes"))

    def compute_top_scores(query_sources: DataFrame, library: DataFrame) -> DataFrame:
        scores = compare(query_sources, as_targets(library), partial_top_k(k + 1))
        return scores.select("source_id", "target_id", "score")

    def merge_batch(batch: DataFrame, _: int, batch_warehouse: Warehouse) -> None:
        library_table = batch_warehouse.keyed_table(
            "live_library", ["molecule_id"], "chunk_no"
        )
        lists_table = batch_warehouse.table(_PROBE_LISTS_TABLE)
        incoming = stage(get_latest_fingerprints(batch))
        if library_table.exists():
            existing_chunks = library_table.read_keys(incoming).selectExpr(
                "molecule_id", "chunk_no as known_chunk"
            )
            newer_rows = incoming.join(existing_chunks, "molecule_id", "left").filter(
                "known_chunk is null or chunk_no > known_chunk"
            )
            updates = stage(newer_rows.drop("known_chunk"))
            existing_scores = lists_table.read()
            stale_sources = stage(
                existing_scores.join(as_targets(updates), "target_id", "left_semi")
                .select("source_id")
                .distinct()
            )
            full_library = latest(
                library_table.read().unionByName(updates), ["molecule_id"], "chunk_no"
            )
            scores = (
                existing_scores.unionByName(compute_top_scores(sources, updates))
                .join(stale_sources, "source_id", "left_anti")
                .unionByName(
                    compute_top_scores(
                        sources.join(stale_sources, "source_id", "left_semi"),
                        full_library,
                    )
                )
            )
        else:
            updates = incoming
            scores = compute_top_scores(sources, incoming)
        # Write the lists before the library, so that a replayed batch can still detect which fingerprints changed.
        lists_table.replace(
            top_n_per_group(scores, ["source_id"], score_desc_order(), k + 1).drop(
                "rank"
            )
        )
        library_table.upsert(updates)

    return foreach_batch(fingerprints, warehouse, _PROBE_LISTS_TABLE, merge_batch)


def _validate_sources_unchanged(sources: DataFrame, table: Table) -> DataFrame:
    """Return the sources stored on the first run. Raise if they changed, as a new source would miss earlier chunks."""
    if not table.exists():
        return table.replace(sources).rows
    stored = table.read()
    if not stored.exceptAll(sources).union(sources.exceptAll(stored)).isEmpty():
        raise ValueError(
            "The probes have changed since this stream began; start it in a new output folder"
        )
    return stored


def read_probe_lists(warehouse: Warehouse, k: int = TOP_TEN) -> DataFrame:
    """Read the top-k lists written by `build_probe_lists_writer`, with rank and tie flag."""
    return top_k(_read_or_empty(warehouse, _PROBE_LISTS_TABLE), k=k)


def build_alerts_writer(
    fingerprints: DataFrame,
    sources: DataFrame,
    warehouse: Warehouse,
    threshold: float = CLOSE_ANALOGUE_THRESHOLD,
) -> DataStreamWriter:
    """Build a writer that appends deduplicated alerts for incoming rows similar to a source, excluding self-matches."""
    keys = ["source_id", "molecule_id", "chunk_no"]

    def append_alerts(batch: DataFrame, _: int, batch_warehouse: Warehouse) -> None:
        # Stage first: packing and scoring in one task would keep two Python workers alive per core.
        hits = compare(
            sources,
            stage(with_packed_fingerprint(batch).filter("words is not null")),
            tanimoto_filter(threshold),
        )
        alerts = (
            hits.filter("source_id != molecule_id")
            .select(*keys, "written_at", "score")
            .dropDuplicates(keys)
        )
        alerts = stage_measured(alerts, first=F.min("chunk_no"), last=F.max("chunk_no"))
        in_chunk_range = F.col("chunk_no").between(
            alerts.measures["first"], alerts.measures["last"]
        )
        batch_warehouse.table(_ALERTS_TABLE).extend(
            alerts.rows.join(
                _read_or_empty(batch_warehouse, _ALERTS_TABLE).filter(in_chunk_range),
                keys,
                "left_anti",
            )
        )

    return foreach_batch(fingerprints, warehouse, _ALERTS_TABLE, append_alerts)


def build_upload_matches_writer(
    files: DataFrame, library: DataFrame, warehouse: Warehouse, k: int = TOP_TEN
) -> DataStreamWriter:
    """Build a writer that appends the top ``k`` library matches per valid uploaded record and quarantines upload issues."""

    def search_uploads(batch: DataFrame, _: int, batch_warehouse: Warehouse) -> None:
        uploads = prepare_uploads(batch, batch_warehouse)
        run_concurrently(
            batch_warehouse.spark,
            lambda: batch_warehouse.table(_UPLOAD_MATCHES_TABLE).append(
                find_nearest_targets(
                    select_valid_records(uploads), as_targets(library), k
                )
            ),
            lambda: batch_warehouse.quarantine(_UPLOAD_MATCHES_TABLE).append(
                find_upload_issues(uploads)
            ),
        )

    return foreach_batch(files, warehouse, _UPLOAD_MATCHES_TABLE, search_uploads)


def _read_or_empty(warehouse: Warehouse, name: str) -> DataFrame:
    return warehouse.table(name).read_or(
        create_local_df(warehouse.spark, [], _SCHEMAS[name])
    )


@job
def stream_probe_top_ten(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the probes' top-ten lists with each new fingerprint chunk.

    Returns the lists, which match the batch search results even when listed fingerprints were
    replaced.
    """
    sources = get_probe_sources(read_table(spark, data_dir, "probes"))
    warehouse = Warehouse(spark, output_dir)
    run_available_now(
        build_probe_lists_writer(
            stream_table(spark, data_dir, "fingerprints"), sources, warehouse
        )
    )
    return read_probe_lists(warehouse)


@job
def stream_similarity_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold: float = CLOSE_ANALOGUE_THRESHOLD,
) -> DataFrame:
    """Monitor incoming fingerprints for close analogues of the probes.

    Returns all alerts so far, one per probe, molecule and chunk. A row triggers an alert even if a newer
    chunk has superseded it.
    """
    sources = get_probe_sources(read_table(spark, data_dir, "probes"))
    warehouse = Warehouse(spark, output_dir)
    run_available_now(
        build_alerts_writer(
            stream_table(spark, data_dir, "fingerprints"), sources, warehouse, threshold
        )
    )
    return _read_or_empty(warehouse, _ALERTS_TABLE)


@job
def stream_input_searches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Search the structure table for the molecules in each new upload.

    Returns all matches so far. Each record gets its own list; records are not deduplicated by name.
    Library fingerprints are recomputed if the structures have changed since the last run. Files whose names
    start with ``_`` or ``.`` are skipped as incomplete uploads and reported in the quarantine table.
    """
    warehouse = Warehouse(spark, output_dir)
    library = materialise_library(data_dir, warehouse, DEFAULT_METHOD, reuse=True).rows
    run_available_now(
        build_upload_matches_writer(
            stream_table(spark, data_dir, "input_files"), library, warehouse
        )
    )
    report_skipped_files(data_dir, "input_files", warehouse)
    return _read_or_empty(warehouse, _UPLOAD_MATCHES_TABLE)
