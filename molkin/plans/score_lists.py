"""Write search results: full score lists as one file per source, and top-k lists as the mart's input table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from molkin.operators.ranking import score_desc_order
from molkin.operators.scoring import compare, tanimoto_filter
from molkin.operators.skew import broadcast_or_salted_join
from molkin.operators.staging import stage_measured
from molkin.sources.score_files import build_sorted_chunks, write_score_files
from molkin.sources.warehouse import Warehouse

TOP_LISTS = "molecule_similarities"


def write_whole_lists(
    sources: DataFrame,
    targets: DataFrame,
    n_targets: int,
    warehouse: Warehouse,
    file_format: str,
) -> DataFrame:
    """Write one score file per source and return the scores as ``source_id, target_id, n_common, score, rank``.

    The files and the ranks are both derived from the chunks of a single distributed sort.
    """
    scores = compare(sources, targets, tanimoto_filter(0.0)).select(
        "source_id", "target_id", "n_common", "score"
    )
    metadata_columns = {
        "chunk": F.monotonically_increasing_id(),
        "n_lines": F.size("lines"),
    }
    chunks = stage_measured(
        build_sorted_chunks(scores, file_format).withColumns(metadata_columns)
    )
    n_sources = write_score_files(sources, chunks.rows, warehouse, file_format)
    warehouse.report("write_whole_lists", n_sources=n_sources, n_targets=n_targets)

    row_offset = F.sum("n_lines").over(
        Window.partitionBy("source_id").orderBy(*score_desc_order())
    ) - F.col("n_lines")
    chunk_offsets = chunks._replace(
        rows=chunks.rows.select("chunk", row_offset.alias("n_before"))
    )
    exploded = broadcast_or_salted_join(chunks.rows, chunk_offsets, "chunk").select(
        "source_id", "n_before", F.posexplode("lines")
    )
    return exploded.selectExpr("source_id", "col.*", "n_before + pos + 1 as rank")


def as_similarities(top_lists: DataFrame) -> DataFrame:
    """Rename the score column of top-k lists to match the mart schema."""
    return top_lists.withColumnRenamed("score", "tanimoto_similarity")


def write_top_lists(top_lists: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite the mart's input table with the top-k lists and return the rows read back from it."""
    written = warehouse.table(TOP_LISTS).replace(as_similarities(top_lists)).rows
    return written.withColumnRenamed("tanimoto_similarity", "score")
