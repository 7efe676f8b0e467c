"""Analytics that relate molecular properties to similarity and to fingerprint bits."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from molkin.functions.bits import (
    CLOSE_ANALOGUE_THRESHOLD,
    N_BITS,
    count_bits,
    words_to_positions,
)
from molkin.functions.numbers import finite_or_null
from molkin.operators.ranking import with_running_totals
from molkin.operators.scoring import score_joined_pairs
from molkin.operators.skew import join_source_and_target, salted_join
from molkin.operators.staging import stage, stage_measured
from molkin.plans.dictionary import deduplicate_dictionary
from molkin.plans.fingerprinting import read_library
from molkin.plans.mart import get_dimension_candidates, read_mart_inputs
from molkin.registry import job
from molkin.schemas import DIMENSION_COLUMNS, NUMERIC_PROPERTIES, TIE_FLAG
from molkin.sources.tables import read_table, read_tables

DIMENSION_MEASURES = tuple(
    name for name, dtype in DIMENSION_COLUMNS.items() if dtype == "double"
)

_ROLLUP_LEVELS = ("molecule_type", "molecular_species", "aromatic_rings")
_CANCELLATION_TOLERANCE = 1e-9


def select_finite_alogp(properties: DataFrame) -> DataFrame:
    """Return ``molecule_id, alogp`` for the rows with a finite ``alogp``."""
    return properties.select("molecule_id", "alogp").filter(
        finite_or_null(F.col("alogp")).isNotNull()
    )


def build_weighted_edges(similarities: DataFrame) -> DataFrame:
    """Return one edge per listed pair, excluding self-pairs, with its maximum similarity in (0, 1] as ``weight``."""
    edges = similarities.filter(
        "source_id != target_id and tanimoto_similarity > 0 and tanimoto_similarity <= 1"
    )
    return edges.groupBy("source_id", "target_id").agg(
        F.max("tanimoto_similarity").alias("weight")
    )


def rescored(similarities: DataFrame, library: DataFrame) -> DataFrame:
    """Return each distinct listed pair with its stored score, its score recomputed from the library, and the change."""
    valid_score = F.when(
        F.col("tanimoto_similarity").between(0, 1), F.col("tanimoto_similarity")
    )
    pair_keys = ["source_id", "target_id"]
    pairs = (
        similarities.dropna(subset=pair_keys)
        .groupBy(pair_keys)
        .agg(F.max(valid_score).alias("listed_score"))
    )
    molecules = stage(library.withColumn("n_set", count_bits(F.col("words"))))
    scored = score_joined_pairs(
        join_source_and_target(pairs, molecules, "left", sample_from=similarities)
    )
    return scored.selectExpr(
        *pair_keys,
        "listed_score",
        "score as current_score",
        "score - listed_score as score_change",
    )


def profile_properties(properties: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Compute completeness, range, mean, exact median and standard deviation per numeric property and molecule type.

    The median is derived from cumulative counts of the distinct values, which avoids shuffling all of
    a type's values to a single task.
    """
    histogram = stage(
        properties.join(
            deduplicate_dictionary(dictionary, "molecule_type"), "molecule_id", "left"
        )
        .unpivot("molecule_type", list(NUMERIC_PROPERTIES), "property", "value")
        .groupBy(
            "molecule_type", "property", finite_or_null(F.col("value")).alias("value")
        )
        .agg(F.count("*").alias("n"))
        .select(F.struct("molecule_type", "property").alias("series"), "value", "n")
    )
    value, n = F.col("value"), F.col("n")
    n_values = F.sum(F.when(value.isNotNull(), n).otherwise(0))
    min_value = F.min(value)
    max_value = F.max(value)
    summary = histogram.groupBy("series").agg(
        n_values.alias("n_values"),
        (F.sum(n) - n_values).alias("n_missing"),
        min_value.alias("min_value"),
        max_value.alias("max_value"),
        F.when(min_value == max_value, min_value)
        .otherwise(F.try_divide(F.sum(value * n), n_values))
        .alias("mean_value"),
    )
    cumulative_counts = with_running_totals(
        histogram.filter(value.isNotNull()), ["series"], "value", n_up_to="n"
    )
    median_low = F.min(F.when(F.expr("2 * n_up_to >= n_values"), value))
    median_high = F.min(F.when(F.expr("2 * n_up_to > n_values"), value))
    variance = F.try_divide(F.sum(n * (value - F.col("mean_value")) ** 2), F.sum(n) - 1)
    median_and_std = (
        salted_join(cumulative_counts, summary, "series", sample_from=histogram)
        .groupBy("series")
        .agg(
            ((median_low + median_high) / 2).alias("median_value"),
            F.sqrt(variance).alias("std_value"),
        )
    )
    return (
        summary.join(median_and_std, "series", "left")
        .select("series.*", "*")
        .drop("series")
    )


def compute_neighbour_differences(
    similarities: DataFrame, properties: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compute the mean and maximum absolute difference between each source and its listed targets, per given property."""
    values = properties.select(
        "molecule_id",
        *(finite_or_null(F.col(name).cast("double")).alias(name) for name in columns),
    )
    differences = {
        name: F.abs(F.col(f"target_{name}") - F.col(f"source_{name}"))
        for name in columns
    }
    summaries = (
        F.struct(
            F.lit(name).alias("property"),
            F.count(difference).alias("n_pairs"),
            F.avg(difference).alias("mean_difference"),
            F.max(difference).alias("max_difference"),
        )
        for name, difference in differences.items()
    )
    per_source = (
        join_source_and_target(similarities, values)
        .groupBy("source_id")
        .agg(F.array(*summaries).alias("summaries"))
    )
    return per_source.select("source_id", F.inline("summaries"))


def roll_up_facts(
    similarities: DataFrame, properties: DataFrame, dictionary: DataFrame
) -> DataFrame:
    """Roll up the facts by the source's type, species and ring count, including all subtotals.

    Facts are pre-aggregated per source, so the rollup expands few rows and needs no distinct count.
    """
    molecules = get_dimension_candidates(properties, dictionary)
    similarity = finite_or_null(F.col("tanimoto_similarity"))
    per_source = (
        salted_join(
            similarities,
            molecules.selectExpr("molecule_id as target_id"),
            "target_id",
            "left_semi",
        )
        .groupBy(F.col("source_id").alias("molecule_id"))
        .agg(
            F.count("*").alias("n_facts"),
            F.count_if(TIE_FLAG).alias("n_flagged"),
            F.sum(similarity).alias("similarity_sum"),
            F.count(similarity).alias("n_similarities"),
        )
    )
    return (
        per_source.join(molecules, "molecule_id")
        .rollup(*_ROLLUP_LEVELS)
        .agg(
            (len(_ROLLUP_LEVELS) - F.bit_count(F.grouping_id())).alias("level"),
            F.sum("n_facts").alias("n_facts"),
            F.count("*").alias("n_sources"),
            F.sum("n_flagged").alias("n_flagged"),
            F.try_divide(F.sum("similarity_sum"), F.sum("n_similarities")).alias(
                "mean_similarity"
            ),
        )
        .select(
            "level",
            *_ROLLUP_LEVELS,
            "n_facts",
            "n_sources",
            "n_flagged",
            "mean_similarity",
        )
    )


def find_property_cliffs(
    similarities: DataFrame,
    properties: DataFrame,
    threshold: float,
    least_difference: float,
) -> DataFrame:
    """Find unordered listed pairs with similarity >= ``threshold`` and an ``alogp`` difference >= ``least_difference``."""
    is_similar = (F.col("source_id") != F.col("target_id")) & F.col(
        "tanimoto_similarity"
    ).between(threshold, 1)
    difference = F.abs(F.col("source_alogp") - F.col("target_alogp"))
    return (
        join_source_and_target(
            similarities.filter(is_similar), select_finite_alogp(properties)
        )
        .filter(difference >= least_difference - _CANCELLATION_TOLERANCE)
        .groupBy(
            F.least("source_id", "target_id").alias("id_a"),
            F.greatest("source_id", "target_id").alias("id_b"),
        )
        .agg(
            F.max("tanimoto_similarity").alias("score"),
            F.max(difference).alias("alogp_difference"),
        )
        .withColumn("cliff_index", F.try_divide("alogp_difference", 1 - F.col("score")))
    )


def summarise_bits(
    library: DataFrame, properties: DataFrame, n_bits: int = N_BITS
) -> DataFrame:
    """For each bit, count the molecules that have it set and compute the mean ``alogp`` with and without it.

    Only set bits are exploded into rows; statistics for the molecules without a bit are derived from the totals.
    """
    labelled = stage_measured(
        library.join(select_finite_alogp(properties), "molecule_id", "left"),
        n_labelled=F.count("alogp"),
        alogp_sum=F.zeroifnull(F.sum("alogp")),
    )
    totals = labelled.measures
    bit = F.explode(words_to_positions(F.col("words"))).alias("bit")
    all_bits = library.sparkSession.range(n_bits, numPartitions=1).select(
        F.col("id").cast("int").alias("bit")
    )
    alogp_sum_unset = totals["alogp_sum"] - F.zeroifnull(F.sum("alogp"))
    return (
        labelled.rows.select(bit, "alogp", F.lit(True).alias("is_set"))
        .unionByName(all_bits, allowMissingColumns=True)
        .groupBy("bit")
        .agg(
            F.count("is_set").alias("n_molecules"),
            F.try_divide(F.count("is_set"), F.lit(labelled.n_rows)).alias("share"),
            F.avg("alogp").alias("mean_alogp_set"),
            F.try_divide(
                alogp_sum_unset, totals["n_labelled"] - F.count("alogp")
            ).alias("mean_alogp_unset"),
        )
    )


def predict_alogp_from_neighbours(
    similarities: DataFrame, properties: DataFrame
) -> DataFrame:
    """Return each source's stored ``alogp`` and the similarity-weighted mean over its targets, excluding itself."""
    edges = build_weighted_edges(similarities)
    alogp = select_finite_alogp(properties)
    return (
        salted_join(
            edges,
            alogp.toDF("target_id", "alogp"),
            "target_id",
            sample_from=similarities,
        )
        .groupBy("source_id")
        .agg(
            F.count("*").alias("n_neighbours"),
            F.expr("sum(weight * alogp) / sum(weight) as estimated_alogp"),
        )
        .join(alogp.toDF("source_id", "stored_alogp"), "source_id", "left")
    )


def _read_similarities_and_properties(
    spark: SparkSession, data_dir: str
) -> list[DataFrame]:
    return read_tables(spark, data_dir, "molecule_similarities", "compound_properties")


@job
def rescore_listed_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore every pair in the stored lists using the current fingerprints.

    ``score_change`` is the current score minus the listed one, and null if either is missing.
    """
    return rescored(
        read_table(spark, data_dir, "molecule_similarities"),
        read_library(spark, data_dir),
    )


@job
def property_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the distribution of each numeric property by molecule type.

    Null and non-finite values count as missing. All statistics are exact, including the median.
    """
    return profile_properties(
        *read_tables(spark, data_dir, "compound_properties", "molecule_dictionary")
    )


@job
def property_deviations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much seven properties differ between structurally similar molecules.

    Returns, per source and property, the number of valid pairs and their mean and maximum absolute
    difference.
    """
    return compute_neighbour_differences(
        *_read_similarities_and_properties(spark, data_dir), DIMENSION_MEASURES
    )


@job
def similarity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the facts by the type, species and ring count of their source.

    ``level`` is the number of grouping columns a row uses, which distinguishes a subtotal from a null value.
    """
    return roll_up_facts(*read_mart_inputs(spark, data_dir))


@job
def property_cliffs(
    spark: SparkSession,
    data_dir: str,
    threshold: float = CLOSE_ANALOGUE_THRESHOLD,
    least_difference: float = 2.0,
) -> DataFrame:
    """Find listed pairs of similar structures whose ``alogp`` differs by at least ``least_difference``.

    ``cliff_index`` is the difference divided by the Tanimoto distance, and is null for identical
    fingerprints.
    """
    return find_property_cliffs(
        *_read_similarities_and_properties(spark, data_dir), threshold, least_difference
    )


@job
def bit_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the library frequency of each of the 2048 bits, and the mean ``alogp`` with and without it.

    A bit that is never set still has a row.
    """
    return summarise_bits(
        read_library(spark, data_dir),
        read_table(spark, data_dir, "compound_properties"),
    )


@job
def neighbour_alogp_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each molecule's ``alogp`` as the similarity-weighted mean over its listed neighbours.

    The stored value is returned for comparison and is not used in the estimate, so a large difference
    indicates a value to review.
    """
    return predict_alogp_from_neighbours(
        *_read_similarities_and_properties(spark, data_dir)
    )
