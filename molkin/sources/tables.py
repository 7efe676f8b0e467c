"""Resolve and read a job's input tables from a data directory.

A table name resolves to the first of these that exists:

1. a warehouse table of that name, so that one job's output directory can be the next job's input;
2. ``<name>.parquet``, either a single file or a directory;
3. the table's raw files: saved page bodies in ``api_pages/``, uploads in ``input_files/``,
   or, for ``score_rows``, the score files written by a search.
"""

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from molkin.files import exists, hash_file_listing, qualify_path
from molkin.frames import create_empty_df
from molkin.schemas import INPUT_TABLES, to_ddl
from molkin.sources.folders import list_files, read_files
from molkin.sources.pages import is_page_file, responses_from_files
from molkin.sources.score_files import read_score_files, score_file_index
from molkin.sources.warehouse import Warehouse

BYTES_PER_MICRO_BATCH = 256 * 1024**3

_RAW_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding schema inference from Parquet footers."""
    if paths := _parquet_paths(spark, data_dir, name):
        return spark.read.schema(to_ddl(INPUT_TABLES[name])).parquet(*paths)
    if name == "score_rows" and score_file_index(Warehouse(spark, data_dir)).exists():
        return read_score_files(Warehouse(spark, data_dir))
    return _read_raw_files(spark, spark.read, data_dir, name)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def read_table_or_empty(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, or return an empty DataFrame if it does not exist yet, as on an initial load."""
    if has_table(spark, data_dir, name):
        return read_table(spark, data_dir, name)
    return create_empty_df(spark, INPUT_TABLES[name])


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    return bool(_parquet_paths(spark, data_dir, name))


def reflect_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with the merged schema inferred from its files."""
    if paths := _parquet_paths(spark, data_dir, name):
        return spark.read.option("mergeSchema", True).parquet(*paths)
    return read_table(spark, data_dir, name)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet``, or the raw file directory, as a streaming file source."""
    # By default the file source skips files modified over a week before the newest, even if they arrive later.
    reader = spark.readStream.options(
        maxBytesPerTrigger=BYTES_PER_MICRO_BATCH, maxFileAge="36500d"
    )
    if not exists(spark, f"{data_dir}/{name}.parquet"):
        return _read_raw_files(spark, reader, data_dir, name)
    # The file source rejects a path to a single file but accepts a glob that matches it.
    return reader.schema(to_ddl(INPUT_TABLES[name])).parquet(
        f"{data_dir}/{{{name}.parquet}}"
    )


def report_skipped_files(data_dir: str, name: str, warehouse: Warehouse) -> None:
    """Quarantine and count the skipped files in a directory of saved pages or streamed uploads."""
    if has_table(warehouse.spark, data_dir, name) or not exists(
        warehouse.spark, f"{data_dir}/{name}"
    ):
        return
    reason = F.when(F.col("n_bytes") == 0, "empty").when(
        F.col("file_name").rlike(r"(\A|/)[._]"), "hidden"
    )
    if name == "api_pages":
        reason = reason.when(~is_page_file(), "misnamed")
    files = list_files(warehouse.spark, f"{data_dir}/{name}").select(
        "file_name", reason.alias("reason")
    )
    skipped = warehouse.quarantine(f"unread_{name}").replace(
        files.filter("reason is not null")
    )
    warehouse.report(f"unread_{name}", n_files=skipped.n_rows)


def get_table_signature(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return a hash that changes whenever the table's files change, without opening them."""
    return hash_file_listing(spark, _parquet_paths(spark, data_dir, name))


def _parquet_paths(spark: SparkSession, data_dir: str, name: str) -> list[str]:
    fallback_path = f"{data_dir}/{name}.parquet"
    return Warehouse(spark, data_dir).table(name).paths() or (
        [fallback_path] if exists(spark, fallback_path) else []
    )


def _read_raw_files(
    spark: SparkSession,
    reader: DataFrameReader | DataStreamReader,
    data_dir: str,
    name: str,
) -> DataFrame:
    table_dir = f"{data_dir}/{name}"
    if name not in ("api_pages", "input_files") or not exists(spark, table_dir):
        raise FileNotFoundError(f"There is no table {name} in {data_dir}")
    if name == "input_files" and isinstance(reader, DataFrameReader):
        return read_files(spark, table_dir)
    files = (
        reader.format("binaryFile")
        .schema(_RAW_FILE_SCHEMA)
        .option("recursiveFileLookup", True)
        .load(table_dir)
    )
    relative_name = (
        f"substring(path, {len(qualify_path(spark, table_dir)) + 2}) as file_name"
    )
    files = files.selectExpr(
        relative_name, "modificationTime as uploaded_at", "content"
    )
    return responses_from_files(files) if name == "api_pages" else files
