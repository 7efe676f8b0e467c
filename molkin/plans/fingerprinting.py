"""Compute fingerprints from structures, and pack those that an external toolkit stored as bit strings.

Fingerprints from different methods set different bits and must never be compared with each other.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from molkin.files import Written
from molkin.frames import compute_rows_digest
from molkin.functions import bits
from molkin.functions.bits import N_BITS, RADIUS
from molkin.functions.evaluation import evaluate_once
from molkin.functions.molfile import bond_graph, circular_fingerprint
from molkin.functions.morgan import morgan_fingerprint
from molkin.functions.smiles import smiles_fault, smiles_fingerprint
from molkin.operators.latest import latest
from molkin.operators.skew import repartition_if_small
from molkin.registry import job
from molkin.session import run_concurrently
from molkin.sources.tables import has_table, read_table, get_table_signature
from molkin.sources.warehouse import Table, Warehouse

MOLECULES_PER_FILE = 50_000

# SMILES fingerprint functions by method name.
METHODS = {"tokens": smiles_fingerprint, "morgan": morgan_fingerprint}
DEFAULT_METHOD = "tokens"

_PACKED_TABLE = "packed_fingerprints"


def with_smiles_fingerprint(df: DataFrame, method: str = DEFAULT_METHOD) -> DataFrame:
    """Add ``words``, the packed fingerprint of the ``smiles`` column, or null if the SMILES is invalid."""
    if method not in METHODS:
        raise ValueError(
            f"The fingerprint method is {' or '.join(METHODS)}, not {method}"
        )
    return df.withColumn("words", evaluate_once(METHODS[method](F.col("smiles"))))


def compute_structure_fingerprints(
    structures: DataFrame, method: str = DEFAULT_METHOD
) -> DataFrame:
    """Return ``molecule_id, words`` for every structure with a valid SMILES."""
    smiles = repartition_if_small(
        structures.selectExpr("molecule_id", "canonical_smiles as smiles"),
        "molecule_id",
    )
    return (
        with_smiles_fingerprint(smiles, method)
        .filter("words is not null")
        .drop("smiles")
    )


def get_fingerprint_table(warehouse: Warehouse, method: str = DEFAULT_METHOD) -> Table:
    """Return the table for ``method``. Each method has its own to keep incompatible fingerprints separate."""
    return warehouse.table(f"fingerprints_by_{method}")


def write_fingerprint_files(
    structures: DataFrame,
    warehouse: Warehouse,
    method: str = DEFAULT_METHOD,
    per_file: int = MOLECULES_PER_FILE,
) -> Written:
    """Compute packed fingerprints and write them to Parquet files of at most ``per_file`` rows."""
    library = compute_structure_fingerprints(structures, method)
    table = get_fingerprint_table(warehouse, method)
    written, n_structures = run_concurrently(
        warehouse.spark,
        lambda: table.replace(library, rows_per_file=per_file),
        structures.count,
    )
    warehouse.report(
        "write_fingerprint_files",
        n_molecules=written.n_rows,
        n_skipped=n_structures - written.n_rows,
    )
    return written


def materialise_library(
    data_dir: str, warehouse: Warehouse, method: str, reuse: bool
) -> Written:
    """Write or reuse the fingerprint files for the structure table.

    Their tag begins with a digest of the source structures. With ``reuse``, the existing files are
    returned if the structures are unchanged, or if ``data_dir`` has no structure table.
    """
    spark = warehouse.spark
    table = get_fingerprint_table(warehouse, method)
    reusable_tag = table.last_tag() if reuse else None
    if reusable_tag and not has_table(spark, data_dir, "compound_structures"):
        return Written.counted(table.read())
    structures = read_table(spark, data_dir, "compound_structures")
    digest = compute_rows_digest(structures, "molecule_id", "canonical_smiles")
    if reusable_tag and reusable_tag.startswith(f"{digest}_"):
        return Written.counted(table.read())
    return write_fingerprint_files(
        structures, warehouse.tagged(f"{digest}_{uuid.uuid4().hex[:8]}"), method
    )


def unpack_fingerprints(library: DataFrame, *other_columns: str) -> DataFrame:
    """Unpack fingerprints to ``molecule_id, fingerprint, n_set``, for tools that read bit strings."""
    words = F.col("words")
    bit_string = bits.words_to_text(words).alias("fingerprint")
    n_set = bits.count_bits(words).alias("n_set")
    return library.select("molecule_id", bit_string, n_set, *other_columns)


def as_targets(library: DataFrame) -> DataFrame:
    """Project a library to ``target_id, words`` for the target side of a comparison."""
    return library.selectExpr("molecule_id as target_id", "words")


def with_packed_fingerprint(df: DataFrame) -> DataFrame:
    """Replace the ``fingerprint`` bit string with packed ``words``, or null if the string is malformed."""
    return df.withColumn(
        "words", evaluate_once(bits.text_to_words(F.col("fingerprint")))
    ).drop("fingerprint")


def find_malformed_fingerprints(df: DataFrame) -> DataFrame:
    """Return the rows whose ``fingerprint`` cannot be packed, with the ``reason``."""
    bit_string = F.col("fingerprint")
    reason = (
        F.when(bit_string.isNull(), "missing")
        .when(F.length(bit_string) != N_BITS, "wrong_length")
        .otherwise("bad_character")
    )
    return df.filter(~bits.is_bit_string(bit_string)).withColumn("reason", reason)


def get_latest_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """Return each molecule's latest valid fingerprint as ``molecule_id, chunk_no, words``, packed before the shuffle."""
    valid = with_packed_fingerprint(
        fingerprints.select("molecule_id", "chunk_no", "fingerprint")
    ).filter("words is not null")
    return latest(valid, ["molecule_id"], "chunk_no")


def read_library(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``molecule_id, words`` from ``data_dir``, deduplicated by `get_latest_fingerprints`.

    If `pack_fingerprints` has written to that directory since the text fingerprints last changed, its
    table is read directly, which avoids the packing and the shuffle.
    """
    packed_signature = (
        table := Warehouse(spark, data_dir).table(_PACKED_TABLE)
    ).last_tag()
    if packed_signature and packed_signature == get_table_signature(
        spark, data_dir, "fingerprints"
    ):
        return table.read().select("molecule_id", "words")
    return get_latest_fingerprints(read_table(spark, data_dir, "fingerprints")).select(
        "molecule_id", "words"
    )


def folded(library: DataFrame) -> DataFrame:
    """Fold fingerprints into half-length bit strings and count the bit collisions."""
    folded_words = F.col("half")
    return library.withColumn("half", bits.fold_in_half(F.col("words"))).select(
        "molecule_id",
        bits.words_to_text(folded_words).alias("folded"),
        bits.count_bits(folded_words).alias("n_set"),
        (bits.count_bits(F.col("words")) - bits.count_bits(folded_words)).alias(
            "n_collisions"
        ),
    )


def compute_graph_fingerprints(
    structures: DataFrame, radius: int = RADIUS, n_bits: int = N_BITS
) -> DataFrame:
    """Compute circular fingerprints (``molecule_id, words``) from the bond graph of every valid molfile."""
    return (
        repartition_if_small(structures.select("molecule_id", "molfile"), "molecule_id")
        .withColumn("graph", evaluate_once(bond_graph(F.col("molfile"))))
        .filter("graph is not null")
        .select(
            "molecule_id",
            circular_fingerprint(F.col("graph"), radius, n_bits).alias("words"),
        )
    )


def compute_vector_fingerprints(vectors: DataFrame) -> DataFrame:
    """Return ``vec_id, fingerprint, n_set`` with one bit per component of every non-empty ``embedding``."""
    return (
        vectors.filter(F.size("embedding") > 0)
        .select(
            "vec_id", bits.to_sign_bit_string(F.col("embedding")).alias("fingerprint")
        )
        .withColumn("n_set", bits.count_ones(F.col("fingerprint")))
    )


@job
def fingerprint_library(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    method: str = DEFAULT_METHOD,
) -> DataFrame:
    """Compute searchable fingerprints for the structure table and write them with a row limit per file.

    The files hold packed bits; the result has bit strings and their set-bit counts. Molecules without a
    valid SMILES are skipped.
    """
    return unpack_fingerprints(
        materialise_library(
            data_dir, Warehouse(spark, output_dir), method, reuse=False
        ).rows
    )


@job
def invalid_structures(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the molecules that are excluded from searches because their SMILES is invalid.

    The ``reason`` is the first of ``missing``, ``bad_character``, ``parentheses`` and ``open_ring``
    that applies.
    """
    structures = read_table(spark, data_dir, "compound_structures")
    reason = evaluate_once(smiles_fault(F.col("canonical_smiles")))
    return structures.select(
        "molecule_id", "canonical_smiles", reason.alias("reason")
    ).filter("reason is not null")


@job
def pack_fingerprints(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Pack the toolkit's text fingerprints into 32 words per molecule, the fastest format for searches.

    Keeps each molecule's latest valid fingerprint and quarantines malformed ones. If written to
    ``data_dir`` itself, the table is reused by all searches there until the text fingerprints change.
    """
    signature = get_table_signature(spark, data_dir, "fingerprints")
    fingerprints = read_table(spark, data_dir, "fingerprints")
    warehouse = Warehouse(spark, output_dir)
    library = get_latest_fingerprints(fingerprints).withColumn(
        "n_set", bits.count_bits(F.col("words"))
    )
    written, quarantined = run_concurrently(
        spark,
        lambda: warehouse.tagged(signature).table(_PACKED_TABLE).replace(library),
        lambda: warehouse.quarantine("fingerprints").replace(
            find_malformed_fingerprints(fingerprints)
        ),
    )
    warehouse.report(
        "pack_fingerprints", n_molecules=written.n_rows, n_malformed=quarantined.n_rows
    )
    return written.rows


@job
def fold_fingerprints(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the library as half-length bit strings, for tools that do not support 2048 bits.

    ``n_collisions`` counts the positions set in both halves, which measures the information lost by folding.
    """
    table = Warehouse(spark, output_dir).table("folded_fingerprints")
    return table.replace(
        folded(read_library(spark, data_dir)), rows_per_file=MOLECULES_PER_FILE
    ).rows


@job
def molfile_circular_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fingerprints from atoms and bonds instead of SMILES, making them independent of atom order.

    Returns bit strings and their set-bit counts. Molecules with a missing or invalid molfile are skipped.
    """
    return unpack_fingerprints(
        compute_graph_fingerprints(read_table(spark, data_dir, "compound_structures"))
    )


@job
def sign_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binarise each descriptor vector to one bit per component, set where the component is positive.

    This lets numeric descriptors be compared like structures. Null and empty vectors are skipped.
    """
    return compute_vector_fingerprints(read_table(spark, data_dir, "embeddings"))
