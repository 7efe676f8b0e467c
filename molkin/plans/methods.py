"""Morgan fingerprints as a replacement for the external toolkit's, and each method's agreement with the toolkit."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from molkin.operators.ranking import TOP_TEN
from molkin.operators.scoring import find_nearest_targets
from molkin.operators.skew import broadcast_or_salted_join
from molkin.operators.staging import stage, stage_measured
from molkin.plans.fingerprinting import (
    fingerprint_library,
    read_library,
    compute_structure_fingerprints,
)
from molkin.plans.input_search import score_input_files
from molkin.registry import job
from molkin.session import run_concurrently
from molkin.sources.tables import read_tables


def compare_fingerprint_methods(
    probes: DataFrame, library: DataFrame, structures: DataFrame, k: int = TOP_TEN
) -> DataFrame:
    """Compare each probe's top-k neighbours in the toolkit's ``library`` with those from each computed fingerprint."""
    molecules = stage(
        library.withColumnRenamed("words", "toolkit")
        .join(
            compute_structure_fingerprints(structures, "tokens").withColumnRenamed(
                "words", "token"
            ),
            "molecule_id",
        )
        .join(
            compute_structure_fingerprints(structures, "morgan").withColumnRenamed(
                "words", "morgan"
            ),
            "molecule_id",
        )
    )
    probe_ids = stage_measured(probes.selectExpr("source_id as molecule_id").distinct())
    sources = stage(
        broadcast_or_salted_join(molecules, probe_ids, "molecule_id").withColumnRenamed(
            "molecule_id", "source_id"
        )
    )

    def rank_neighbours(method: str) -> DataFrame:
        targets = molecules.selectExpr("molecule_id as target_id", f"{method} as words")
        neighbours = find_nearest_targets(
            sources.selectExpr("source_id", f"{method} as words"),
            targets,
            k,
            exclude_self=True,
        )
        return neighbours.selectExpr("source_id", "target_id", f"rank as {method}")

    toolkit_ranks, token_ranks, morgan_ranks = run_concurrently(
        probes.sparkSession,
        *(
            partial(rank_neighbours, method)
            for method in ("toolkit", "token", "morgan")
        ),
    )
    return (
        sources.select("source_id")
        .join(toolkit_ranks, "source_id", "left")
        .join(token_ranks, ["source_id", "target_id"], "left")
        .join(morgan_ranks, ["source_id", "target_id"], "left")
        .unpivot(["source_id", "toolkit"], ["token", "morgan"], "method", "rank")
        .groupBy("source_id", "method")
        .agg(
            F.count("toolkit").cast("int").alias("n_toolkit"),
            F.count("rank").cast("int").alias("n_shared"),
            F.min(F.when(F.col("toolkit") == 1, F.col("rank"))).alias("best_hit_rank"),
        )
    )


@job
def morgan_fingerprint_library(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write Morgan fingerprints for the structure table. Equivalent SMILES produce the same fingerprint.

    Returns them as bit strings with their set-bit count. Molecules without a valid SMILES are dropped and
    counted in the report.
    """
    return fingerprint_library(spark, data_dir, output_dir, "morgan")


@job
def morgan_score_input_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    reuse_fingerprints: bool = False,
) -> DataFrame:
    """Write one CSV file per uploaded name with its Morgan similarity to every molecule in the structure table.

    Returns the same scores with ranks. Equivalent SMILES score 1, as do enantiomers.
    """
    return score_input_files(
        spark,
        data_dir,
        output_dir,
        method="morgan",
        reuse_fingerprints=reuse_fingerprints,
    )


@job
def fingerprint_method_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the token and Morgan fingerprints' recall of the toolkit's top ten, to evaluate them as replacements.

    Only molecules with all three fingerprints are included. Returns, per probe and method, the toolkit's
    hit count, the number of shared hits, and the method's rank for the toolkit's best hit.
    """
    probes, structures = read_tables(spark, data_dir, "probes", "compound_structures")
    return compare_fingerprint_methods(
        probes, read_library(spark, data_dir), structures
    )
