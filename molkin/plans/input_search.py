"""Search the structure library for the molecules in uploaded files."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from molkin.files import Written
from molkin.functions.bits import words_to_text
from molkin.functions.smiles import smiles_fault
from molkin.operators.latest import latest
from molkin.operators.ranking import TOP_TEN, top_k
from molkin.operators.scoring import find_nearest_targets
from molkin.operators.skew import broadcast_or_salted_join, salted_join
from molkin.operators.staging import stage_measured
from molkin.plans.fingerprinting import (
    DEFAULT_METHOD,
    as_targets,
    with_smiles_fingerprint,
    materialise_library,
)
from molkin.plans.score_lists import write_top_lists, write_whole_lists
from molkin.registry import job
from molkin.schemas import TIE_FLAG
from molkin.session import run_concurrently
from molkin.sources.folders import read_files
from molkin.sources.score_files import read_top_scores
from molkin.sources.tables import read_table, read_tables
from molkin.sources.uploads import (
    IS_ACCEPTED,
    IS_SKIPPED_FILE,
    DecodedUploads,
    decode_uploads,
)
from molkin.sources.warehouse import Warehouse


def prepare_uploads(
    files: DataFrame, warehouse: Warehouse, method: str = DEFAULT_METHOD
) -> DecodedUploads:
    """Decode the files once and fingerprint their records. ``words`` is null for invalid SMILES.

    Records are repartitioned after decoding, so fingerprinting a large file is spread across many tasks.
    """
    decoded = stage_measured(
        with_smiles_fingerprint(
            decode_uploads(files).rows.repartition("file_name", "record_no"), method
        ),
        n_files=F.expr("count_if(record_no = 0)"),
        n_skipped_files=F.count_if(F.expr(IS_SKIPPED_FILE)),
        n_accepted_records=F.count_if(F.expr(IS_ACCEPTED)),
        n_rejected_records=F.count("reason"),
        n_invalid_smiles=F.count_if(F.expr(f"{IS_ACCEPTED} and words is null")),
        n_fingerprints=F.count_if(F.expr(f"{IS_ACCEPTED} and words is not null")),
    )
    warehouse.report("prepare_uploads", **decoded.measures)
    return DecodedUploads(decoded.rows)


def find_upload_issues(uploads: DecodedUploads) -> DataFrame:
    """Return the data quality issues in prepared uploads, with file, record and ``reason``.

    Covers skipped files, rejected records, invalid SMILES and duplicate molecule names.
    """
    accepted = uploads.accepted()
    smiles_error = F.concat(
        F.lit("smiles_"), F.coalesce(smiles_fault(F.col("smiles")), F.lit("unparsable"))
    )
    invalid = (
        uploads.accepted("words")
        .filter("words is null")
        .drop("words")
        .withColumn("reason", smiles_error)
    )
    duplicates = salted_join(
        accepted,
        accepted.groupBy("molecule_name").count().filter("count > 1"),
        "molecule_name",
    )
    return (
        uploads.rejected()
        .unionByName(uploads.skipped_files(), allowMissingColumns=True)
        .unionByName(invalid)
        .unionByName(
            duplicates.drop("count").withColumn("reason", F.lit("repeated_name"))
        )
    )


def quarantine_uploads(uploads: DecodedUploads, warehouse: Warehouse) -> None:
    """Write the output of `find_upload_issues` to quarantine and report the row count."""
    issues = warehouse.quarantine("uploads").replace(find_upload_issues(uploads))
    warehouse.report("quarantine_uploads", n_problems=issues.n_rows)


def select_valid_records(uploads: DecodedUploads) -> DataFrame:
    """Return ``file_name, record_no, molecule_name, words`` for accepted records that have a fingerprint."""
    return uploads.accepted("words").filter("words is not null").drop("smiles")


def get_input_sources(uploads: DecodedUploads) -> DataFrame:
    """Return ``source_id, words`` from the last valid record for each molecule name."""
    latest_records = latest(
        select_valid_records(uploads), ["molecule_name"], "file_name", "record_no"
    )
    return latest_records.selectExpr("molecule_name as source_id", "words")


def load_folder(
    folder: str, warehouse: Warehouse, method: str = DEFAULT_METHOD
) -> DataFrame:
    """Fingerprint the uploads under a folder and report on every file, including empty and hidden ones.

    Returns one row per accepted record, with its file's relative name, size and status, and its fingerprint
    as text or null. A file with no accepted records gets a single row. Upload issues are quarantined.
    """
    uploads = prepare_uploads(read_files(warehouse.spark, folder), warehouse, method)
    quarantine_uploads(uploads, warehouse)
    accepted = uploads.rows.filter(IS_ACCEPTED).withColumn(
        "fingerprint", words_to_text(F.col("words"))
    )
    unmatched_files = uploads.rows.filter("record_no = 0").join(
        accepted.select("file_name").distinct(), "file_name", "left_anti"
    )
    records = accepted.select(
        "file_name", "record_no", "n_bytes", "status", "molecule_name", "fingerprint"
    )
    return records.unionByName(
        unmatched_files.select("file_name", "n_bytes", "status"),
        allowMissingColumns=True,
    )


def write_top_k_from_score_files(
    score_warehouse: Warehouse, warehouse: Warehouse, k: int = TOP_TEN
) -> DataFrame:
    """Write top-k lists from a warehouse's current score files, and return them with each file's ``n_targets``."""
    # Read one extra row to detect a tie at the cutoff.
    top_scores = read_top_scores(score_warehouse, k + 1)
    top_lists, target_counts = run_concurrently(
        warehouse.spark,
        lambda: write_top_lists(top_k(top_scores.drop("n_lines"), k=k), warehouse),
        lambda: stage_measured(
            top_scores.groupBy("source_id").agg(F.sum("n_lines").alias("n_targets"))
        ),
    )
    return broadcast_or_salted_join(top_lists, target_counts, "source_id")


def resolve_names(records: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Resolve each distinct ``molecule_name`` by exact id, falling back to preferred name (ASCII case-insensitive)."""

    def normalise_name(column_name: str) -> Column:
        return F.translate(
            F.trim(column_name), string.ascii_uppercase, string.ascii_lowercase
        ).alias("name_key")

    names = stage_measured(
        records.select("molecule_name", normalise_name("molecule_name")).distinct()
    )
    known_molecules = dictionary.filter("molecule_id is not null")
    id_matches = broadcast_or_salted_join(
        known_molecules.selectExpr("molecule_id as molecule_name"),
        names,
        "molecule_name",
        "left_semi",
    )
    name_matches = (
        broadcast_or_salted_join(
            known_molecules.select("molecule_id", normalise_name("pref_name")),
            names,
            "name_key",
            "left_semi",
        )
        .distinct()
        .groupBy("name_key")
        .agg(F.count("*").alias("n_named"), F.min("molecule_id").alias("named_id"))
    )
    is_id, n_named = F.col("is_id"), F.col("n_named")
    outcome = (
        F.when(is_id, "id")
        .when(n_named == 1, "name")
        .when(n_named > 1, "ambiguous")
        .otherwise("unknown")
    )
    return (
        names.rows.join(
            id_matches.distinct().withColumn("is_id", F.lit(True)),
            "molecule_name",
            "left",
        )
        .join(name_matches, "name_key", "left")
        .select(
            "molecule_name",
            outcome.alias("outcome"),
            F.when(is_id, 1).otherwise(F.zeroifnull(n_named)).alias("n_candidates"),
            F.when(is_id, F.col("molecule_name"))
            .when(n_named == 1, F.col("named_id"))
            .alias("molecule_id"),
        )
    )


def _search_for_uploads(
    data_dir: str,
    warehouse: Warehouse,
    method: str,
    reuse_fingerprints: bool,
    search: Callable[[DataFrame, Written], DataFrame],
) -> DataFrame:
    """Fingerprint uploads and structures, then run ``search`` on the inputs and the materialised library."""
    uploads, library = run_concurrently(
        warehouse.spark,
        lambda: prepare_uploads(
            read_table(warehouse.spark, data_dir, "input_files"), warehouse, method
        ),
        lambda: materialise_library(data_dir, warehouse, method, reuse_fingerprints),
    )
    return run_concurrently(
        warehouse.spark,
        lambda: search(get_input_sources(uploads), library),
        lambda: quarantine_uploads(uploads, warehouse),
    )[0]


@job
def read_input_molecules(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read molecule names and SMILES from all uploads, and quarantine any issues.

    Returns the accepted records, unchanged, with their file name and record number. A malformed file
    does not fail the job.
    """
    warehouse = Warehouse(spark, output_dir)
    uploads = prepare_uploads(read_table(spark, data_dir, "input_files"), warehouse)
    quarantine_uploads(uploads, warehouse)
    return uploads.accepted()


@job
def input_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each upload's status and its counts of accepted, overlong and incomplete records.

    The status is the first of ``empty``, ``unsupported``, ``unreadable``, ``missing_columns``,
    ``quotes_off`` and ``ok`` that applies.
    """
    return decode_uploads(read_table(spark, data_dir, "input_files")).report()


@job
def resolve_input_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each uploaded name to a molecule id, since the mart joins on ids.

    The ``outcome`` is ``id``, ``name``, ``ambiguous`` or ``unknown``. Only the first two have a non-null
    ``molecule_id``.
    """
    files, dictionary = read_tables(
        spark, data_dir, "input_files", "molecule_dictionary"
    )
    return resolve_names(decode_uploads(files).accepted(), dictionary)


@job
def score_input_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    file_format: str = "csv",
    method: str = DEFAULT_METHOD,
    reuse_fingerprints: bool = False,
) -> DataFrame:
    """Write one file per uploaded name with its scores against every molecule in the structure table.

    Returns the same scores with ranks. If a name was uploaded more than once, its last valid record is
    used.
    """
    warehouse = Warehouse(spark, output_dir)

    def search(sources: DataFrame, library: Written) -> DataFrame:
        return write_whole_lists(
            sources, as_targets(library.rows), library.n_rows, warehouse, file_format
        )

    ranked = _search_for_uploads(
        data_dir, warehouse, method, reuse_fingerprints, search
    )
    return ranked.selectExpr("source_id as source_name", "target_id", "score", "rank")


@job
def top_ten_for_input_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = TOP_TEN,
    method: str = DEFAULT_METHOD,
    reuse_fingerprints: bool = False,
) -> DataFrame:
    """Search the structure table for the uploaded molecules and write their top-k hits as the mart's input.

    Returns up to ``k`` ranked rows per name, with the tie flag. Full score lists are never materialised.
    """
    warehouse = Warehouse(spark, output_dir)

    def search(sources: DataFrame, library: Written) -> DataFrame:
        return write_top_lists(
            find_nearest_targets(sources, as_targets(library.rows), k), warehouse
        )

    top_lists = _search_for_uploads(
        data_dir, warehouse, method, reuse_fingerprints, search
    )
    return top_lists.withColumnRenamed("source_id", "source_name")


@job
def top_ten_of_written_score_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, k: int = TOP_TEN
) -> DataFrame:
    """Write a full score file per uploaded name, and derive the mart's input from those files alone.

    Returns up to ``k`` ranked rows per name, with the tie flag and the file's line count. Files written
    to the same warehouse for other names by earlier runs are also included.
    """
    warehouse = Warehouse(spark, output_dir)
    score_input_files(spark, data_dir, warehouse.root)
    top_lists = write_top_k_from_score_files(warehouse, warehouse, k)
    return top_lists.selectExpr(
        "source_id as source_name", "target_id", "score", "rank", TIE_FLAG, "n_targets"
    )
