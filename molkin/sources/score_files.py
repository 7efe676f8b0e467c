"""Read and write ranked score files, one per source.

Each run writes to a new directory and then updates the index table, ``score_files/index``, to point to it.
This atomically replaces the files of the sources scored in that run and leaves the others unchanged.
"""

import uuid
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from molkin.files import change_suffixes
from molkin.frames import create_local_df
from molkin.kernels.score_chunks import best_lines, pack_chunks
from molkin.operators.ranking import score_desc_order
from molkin.operators.skew import salted_join
from molkin.operators.staging import stage
from molkin.sources.warehouse import KeyedTable, Warehouse

FORMATS = ("csv", "parquet")

_FOLDER = "score_files"
_LINE = "target_id string, score double"
_HEADER = "target_id,score"
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def file_key(source_id: Column) -> Column:
    """Return a directory name for a source that is safe on any file system, including case-insensitive ones.

    Standard IDs are used as is. Other names are sanitized and suffixed with an MD5 hash to avoid collisions.
    """
    sanitized = F.substring(F.regexp_replace(source_id, "[^A-Za-z0-9_-]", "_"), 1, 64)
    return F.when(source_id.rlike(r"\A[A-Z][A-Z0-9_-]{0,63}\z"), source_id).otherwise(
        F.concat_ws(".", sanitized, F.md5(source_id))
    )


def build_sorted_chunks(scores: DataFrame, file_format: str = "csv") -> DataFrame:
    """Sort scores with a single range shuffle and pack consecutive rows into chunks of ``lines``.

    Range partitioning splits large sources across tasks. Each chunk carries its first row's ``score`` and
    ``target_id`` as its sort key. For CSV output, the ``csv`` text is serialized here, while each input row is
    still a single score: a batch of whole chunks would send millions of scores to Python at once.
    """
    sort_keys = [F.col("source_id"), *score_desc_order()]
    lines = F.array(F.struct(*scores.drop("source_id").columns)).alias("lines")
    schema = scores.select(
        "source_id", "score", "target_id", lines, F.lit("").alias("csv")
    ).schema.toNullable()
    pack = partial(pack_chunks, with_csv=file_format == "csv")
    return (
        scores.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(pack, schema)
    )


def write_score_files(
    sources: DataFrame,
    chunks: DataFrame,
    warehouse: Warehouse,
    file_format: str = "csv",
) -> int:
    """Write one file of ``target_id, score``, best first, from each source's `sorted_chunks`; return how many sources.

    CSV text is made by all tasks, and a source's own task only puts its few chunks in order. A Parquet
    file cannot be pieced together, so there that task orders the lines.
    """
    if file_format not in FORMATS:
        raise ValueError(
            f"Score files are written as {' or '.join(FORMATS)}, not as {file_format}"
        )
    run_id = int(score_file_index(warehouse).last_tag() or 0) + 1
    run_dir = f"run-{run_id:06d}-{uuid.uuid4().hex[:8]}"
    write = _write_csv if file_format == "csv" else _write_parquet
    write(
        chunks.withColumn("source", file_key(F.col("source_id"))),
        f"{warehouse.root}/{_FOLDER}/{run_dir}",
    )

    index_entries = sources.select(
        "source_id",
        F.lit(run_id).cast("bigint").alias("run_id"),
        F.lit(run_dir).alias("run"),
        F.lit(file_format).alias("format"),
        F.concat(F.lit(f"{run_dir}/source="), file_key(F.col("source_id"))).alias(
            "folder"
        ),
        F.current_timestamp().alias("written_at"),
    )
    return score_file_index(warehouse.tagged(str(run_id))).append(index_entries).n_rows


def _write_csv(chunks: DataFrame, folder: str) -> None:
    is_first_chunk = (
        F.row_number().over(Window.partitionBy("source").orderBy(*score_desc_order()))
        == 1
    )
    csv_chunks = chunks.withColumn("header", F.when(is_first_chunk, _HEADER))
    csv_chunks = csv_chunks.sortWithinPartitions("source", *score_desc_order()).select(
        "source", F.concat_ws("\n", "header", "csv")
    )
    csv_chunks.write.partitionBy("source").text(folder, compression="none")
    change_suffixes(chunks.sparkSession, folder, ".txt", ".csv")


def _write_parquet(chunks: DataFrame, folder: str) -> None:
    scores = (
        chunks.repartition("source")
        .select("source", F.inline("lines"))
        .select("source", "target_id", "score")
    )
    scores.sortWithinPartitions("source", *score_desc_order()).write.partitionBy(
        "source"
    ).parquet(folder)


def score_file_index(warehouse: Warehouse) -> KeyedTable:
    """Return the index mapping each ``source_id`` to its current file's ``folder`` under ``score_files``."""
    return warehouse.keyed_table(f"{_FOLDER}/index", ["source_id"], "run_id")


def read_score_files(warehouse: Warehouse) -> DataFrame:
    """Read every source's current score file into a DataFrame with the ``score_rows`` schema."""
    index = score_file_index(warehouse).read()
    scores = _with_folder(_read_active_runs(warehouse, index))
    return salted_join(scores, index, "folder").select(
        "source_id", "target_id", "score", "run_id", "written_at"
    )


def read_top_scores(warehouse: Warehouse, n: int) -> DataFrame:
    """``source_id, target_id, score`` of each current file's ``n`` best lines, whose ``n_lines`` add up to its length.

    Every line is read, but only once, and none is sorted, joined or shuffled unless it is among the best.
    """
    index = score_file_index(warehouse).read()
    top_scores = _read_active_runs(warehouse, index).mapInArrow(
        partial(best_lines, n=n), f"{_LINE}, path string, n_lines long"
    )
    return (
        _with_folder(stage(top_scores))
        .join(index, "folder")
        .select("source_id", "target_id", "score", "n_lines")
    )


def _read_active_runs(warehouse: Warehouse, index: DataFrame) -> DataFrame:
    """``target_id, score, path`` from the runs that still hold a current file."""
    spark = warehouse.spark
    scores = create_local_df(spark, [], f"{_LINE}, path string")
    for file_format, run_dirs in (
        index.groupBy("format").agg(F.collect_set("run")).collect()
    ):
        reader = (
            spark.read.format(file_format)
            .schema(_LINE)
            .options(**_CSV_OPTIONS, recursiveFileLookup=True)
        )
        run_scores = reader.load(
            [f"{warehouse.root}/{_FOLDER}/{run_dir}" for run_dir in run_dirs],
            pathGlobFilter=f"*.{file_format}",
        )
        # The CSV reader parses an empty ID as null.
        scores = scores.union(
            run_scores.select(
                F.coalesce("target_id", F.lit("")), "score", "_metadata.file_path"
            )
        )
    return scores


def _with_folder(scores: DataFrame) -> DataFrame:
    """Replace ``path`` with the ``folder`` join key. A regex would cost far more than reading the row."""
    return scores.withColumn(
        "folder", F.substring_index(F.substring_index("path", "/", -3), "/", 2)
    ).drop("path")
