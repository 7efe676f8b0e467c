"""Build a training mix: drop toxic, near-duplicate and contaminated documents, redact secrets, and mix sources.

Each stage takes a SparkSession, the previous stage's output, and the directory containing the other
input tables. Every stage except the last preserves its input columns.
"""

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from molkin.frames import quoted
from molkin.llm.decontamination import find_contamination
from molkin.llm.jaccard_join import drop_near_duplicates
from molkin.llm.mixing import build_mixed_texts
from molkin.llm.queries import read_table, standard_mix, standard_toxicity_model
from molkin.llm.secret_scan import redact_secrets
from molkin.llm.toxicity import score_toxicity
from molkin.operators.staging import stage
from molkin.session import build_session

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def _set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless already configured, as executors hold several off-heap copies of each batch."""
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, "8m")


def _wrap_rows_in_struct(docs: DataFrame) -> DataFrame:
    """Select ``text`` and a ``row`` struct of all input columns, so columns added later cannot overwrite them."""
    return docs.select(
        "text", F.struct([quoted(name) for name in docs.columns]).alias("row")
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on ``docs`` and ``labels``. Null and empty texts are kept."""
    _set_default_arrow_batch_size(spark)
    return (
        score_toxicity(
            _wrap_rows_in_struct(docs), standard_toxicity_model(docs, sf_dir)
        )
        .filter("predicted = 0")
        .select("row.*")
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each cluster of near-duplicates.

    Documents are linked at 80% similarity of their five-word shingles. Texts with no words are kept.
    """
    _set_default_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a ten-word n-gram with ``benchmark``. Null and empty texts are kept."""
    flagged_df = find_contamination(
        _wrap_rows_in_struct(docs), read_table(spark, sf_dir, "benchmark")
    )
    return flagged_df.filter("not contaminated").select("row.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and update ``n_chars``. No rows are dropped, and documents without secrets are unchanged."""
    n_chars = F.when(F.size("secrets") > 0, F.length("text")).otherwise(
        F.col("row.n_chars")
    )
    row = F.col("row").withField("text", F.col("text")).withField("n_chars", n_chars)
    return (
        redact_secrets(_wrap_rows_in_struct(docs))
        .select(row.alias("row"))
        .select("row.*")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build the training mix as shuffled shards, one row per document chunk. Texts with no words are excluded."""
    return build_mixed_texts(docs, standard_mix(docs))


STAGES: list[tuple[str, Stage]] = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_copies),
    ("decontamination", drop_contaminated),
    ("secrets", mask_secrets),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared staging directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, apply_stage in STAGES:
        docs = stage(apply_stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "output_dir",
        help="new folder for the mix, as Parquet with a subfolder per shard",
    )
    options = parser.parse_args()
    mix = run(build_session(), options.data_dir)
    mix.sortWithinPartitions("shard", "position", "block_offset").write.partitionBy(
        "shard"
    ).parquet(options.output_dir)
