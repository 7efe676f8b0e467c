"""Similarity search of probes against the fingerprint library. Both are fingerprinted by the same external toolkit."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from molkin.functions.bits import CLOSE_ANALOGUE_THRESHOLD
from molkin.operators import scoring
from molkin.operators.constraints import union_violations, find_key_violations
from molkin.operators.latest import latest
from molkin.operators.ranking import TOP_TEN, score_desc_order, top_n_per_group, argmax
from molkin.operators.scoring import compare, find_nearest_targets
from molkin.operators.skew import salted_join
from molkin.operators.staging import stage, stage_measured
from molkin.plans.dictionary import deduplicate_dictionary, get_registry_states
from molkin.plans.fingerprinting import (
    as_targets,
    find_malformed_fingerprints,
    with_packed_fingerprint,
    read_library,
)
from molkin.plans.score_lists import write_whole_lists
from molkin.registry import job
from molkin.session import run_concurrently
from molkin.sources.tables import read_table, read_tables
from molkin.sources.warehouse import Warehouse


def get_probe_sources(probes: DataFrame) -> DataFrame:
    """Return the latest valid fingerprint for each non-null probe id, as ``source_id, words``."""
    valid_probes = with_packed_fingerprint(
        probes.filter("source_id is not null")
    ).filter("words is not null")
    return latest(valid_probes, ["source_id"], "probe_no").select("source_id", "words")


def find_hits_above_threshold(
    sources: DataFrame, targets: DataFrame, threshold: float
) -> DataFrame:
    """Return all pairs scoring at least ``threshold``, with the hit count per source."""
    scores = compare(sources, targets, scoring.tanimoto_filter(threshold))
    hits = stage(scores.select("source_id", "target_id", "score"))
    return salted_join(
        hits, hits.groupBy("source_id").agg(F.count("*").alias("n_hits")), "source_id"
    )


def find_containing_targets(
    sources: DataFrame, targets: DataFrame, share: float
) -> DataFrame:
    """Return all pairs whose target contains at least ``share`` of the source's bits, regardless of extra bits."""
    return compare(sources, targets, scoring.containment_filter(share)).selectExpr(
        "source_id",
        "target_id",
        "n_common / n_source as containment",
        "n_target - n_common as n_extra",
    )


def filter_drug_like_and_active(
    library: DataFrame, properties: DataFrame, id_lookup: DataFrame
) -> DataFrame:
    """Keep molecules that have no rule-of-five violations and whose only registry status is active."""
    active = get_registry_states(id_lookup).filter(
        "is_called_active and not is_retired"
    )
    drug_like = properties.filter("num_ro5_violations = 0")
    return library.join(drug_like, "molecule_id", "left_semi").join(
        active, "molecule_id", "left_semi"
    )


def find_nearest_parents(
    sources: DataFrame, targets: DataFrame, dictionary: DataFrame, k: int = TOP_TEN
) -> DataFrame:
    """Return each source's top ``k`` parent compounds, excluding its own, with the best target per parent."""
    parents = stage(
        deduplicate_dictionary(dictionary, "parent_id").filter(
            "parent_id != molecule_id"
        )
    )

    def with_parent_group(df: DataFrame, side: str) -> DataFrame:
        joined = df.join(
            parents.withColumnRenamed("molecule_id", f"{side}_id"), f"{side}_id", "left"
        )
        return joined.select(
            f"{side}_id",
            F.coalesce("parent_id", f"{side}_id").alias(f"{side}_group"),
            "words",
        )

    reducer = scoring.partial_top_k(k, one_per_group=True)
    best_per_parent = (
        compare(
            with_parent_group(sources, "source"),
            with_parent_group(targets, "target"),
            reducer,
        )
        .groupBy("source_id", F.col("target_group").alias("parent_id"))
        .agg(
            argmax("target_id", "score").alias("target_id"),
            F.max("score").alias("score"),
        )
    )
    return top_n_per_group(best_per_parent, ["source_id"], score_desc_order(), k)


def rank_by_max_fusion(
    sources: DataFrame, targets: DataFrame, n_targets: int
) -> DataFrame:
    """Return the top ``n_targets`` targets by maximum score across sources, excluding the sources themselves."""
    sources = stage(sources)
    candidates = targets.join(
        sources.selectExpr("source_id as target_id"), "target_id", "left_anti"
    )
    order = [F.desc("best_score"), F.asc("target_id")]
    top_targets = (
        scoring.summarise_targets(sources, candidates)
        .drop("n_scores")
        .orderBy(*order)
        .limit(n_targets)
    )
    return top_targets.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def compute_score_histograms(
    sources: DataFrame, targets: DataFrame, n_buckets: int
) -> DataFrame:
    """Count targets per source and score bucket, with a cumulative count from the highest bucket down."""
    cumulative_window = Window.partitionBy("source_id").orderBy(F.desc("bucket"))
    return (
        compare(sources, targets, scoring.partial_histograms(n_buckets))
        .groupBy("source_id", "bucket")
        .agg(F.sum("n_targets").alias("n_targets"))
        .withColumn("n_at_least", F.sum("n_targets").over(cumulative_window))
    )


def quarantine_bad_fingerprints(
    probes: DataFrame, fingerprints: DataFrame, warehouse: Warehouse
) -> None:
    """Quarantine malformed fingerprints and null or duplicate ids from both inputs, and report the counts."""
    key_violations = union_violations(
        find_key_violations(probes, "probes", "source_id"),
        find_key_violations(fingerprints, "fingerprints", "molecule_id"),
    )
    warehouse.report(
        "check_fingerprints",
        n_malformed_probes=warehouse.quarantine("probes")
        .replace(find_malformed_fingerprints(probes))
        .n_rows,
        n_malformed_targets=warehouse.quarantine("fingerprints")
        .replace(find_malformed_fingerprints(fingerprints))
        .n_rows,
        n_null_or_repeated_ids=warehouse.quarantine("fingerprint_ids")
        .replace(key_violations)
        .n_rows,
    )


def read_probes_and_targets(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return get_probe_sources(read_table(spark, data_dir, "probes")), as_targets(
        read_library(spark, data_dir)
    )


@job
def ranked_probe_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    file_format: str = "csv",
) -> DataFrame:
    """Write one file per probe with its scores against every fingerprint in the library.

    Returns the same scores with ranks and common bit counts. Malformed fingerprints and duplicate ids are
    quarantined.
    """
    probes, fingerprints = read_tables(spark, data_dir, "probes", "fingerprints")
    warehouse = Warehouse(spark, output_dir)

    def write_scores() -> DataFrame:
        targets = stage_measured(as_targets(read_library(spark, data_dir)))
        return write_whole_lists(
            get_probe_sources(probes),
            targets.rows,
            targets.n_rows,
            warehouse,
            file_format,
        )

    return run_concurrently(
        spark,
        write_scores,
        lambda: quarantine_bad_fingerprints(probes, fingerprints, warehouse),
    )[0]


@job
def probe_top_ten(spark: SparkSession, data_dir: str, k: int = TOP_TEN) -> DataFrame:
    """Return the top ``k`` library hits for each probe (default 10).

    Rows are ranked by score, then by id, and flagged if a target with the same score falls outside the
    top ``k``. Self-matches are included.
    """
    return find_nearest_targets(*read_probes_and_targets(spark, data_dir), k)


@job
def threshold_search(
    spark: SparkSession, data_dir: str, threshold: float = CLOSE_ANALOGUE_THRESHOLD
) -> DataFrame:
    """Return all hits scoring at least ``threshold`` (default 0.7), with no limit per probe.

    Each row includes its probe's hit count. Probes with no hits are omitted.
    """
    return find_hits_above_threshold(
        *read_probes_and_targets(spark, data_dir), threshold
    )


@job
def filtered_top_ten(spark: SparkSession, data_dir: str, k: int = TOP_TEN) -> DataFrame:
    """Search only molecules that have no rule-of-five violations and are active in the registry.

    The filter runs before the top-k limit, so ineligible hits do not shorten the results. Self-matches are excluded.
    """
    probes, properties, id_lookup = read_tables(
        spark, data_dir, "probes", "compound_properties", "id_lookup"
    )
    eligible = filter_drug_like_and_active(
        read_library(spark, data_dir), properties, id_lookup
    )
    return find_nearest_targets(
        get_probe_sources(probes), as_targets(eligible), k, exclude_self=True
    )


@job
def top_ten_distinct_parents(
    spark: SparkSession, data_dir: str, k: int = TOP_TEN
) -> DataFrame:
    """Return each probe's top hits, deduplicated by parent compound so salts of one molecule do not dominate.

    Each parent is represented by its highest-scoring form. Forms of the probe's own parent are excluded.
    """
    dictionary = read_table(spark, data_dir, "molecule_dictionary")
    return find_nearest_parents(
        *read_probes_and_targets(spark, data_dir), dictionary, k
    )


@job
def containment_search(
    spark: SparkSession, data_dir: str, share: float = 0.8
) -> DataFrame:
    """Approximate a substructure search by finding molecules that contain most of a probe's bits.

    Unlike the Tanimoto score, ``containment`` does not penalise larger targets. ``n_extra`` counts the
    bits set only in the target.
    """
    return find_containing_targets(*read_probes_and_targets(spark, data_dir), share)


@job
def fused_probe_ranking(
    spark: SparkSession, data_dir: str, n_targets: int = 500
) -> DataFrame:
    """Build one shortlist for the whole probe set, ranking molecules by their maximum score across probes.

    Each row includes the best-matching probe and the mean score over all probes. The probes' own
    molecules are excluded.
    """
    return rank_by_max_fusion(*read_probes_and_targets(spark, data_dir), n_targets)


@job
def probe_score_histogram(
    spark: SparkSession, data_dir: str, n_buckets: int = 20
) -> DataFrame:
    """Compute a score histogram per probe to show how many hits a given threshold would return.

    ``n_at_least`` counts the hits at or above the bucket's lower bound. Empty buckets are omitted.
    """
    return compute_score_histograms(
        *read_probes_and_targets(spark, data_dir), n_buckets
    )
