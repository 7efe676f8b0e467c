"""Decode uploaded CSV and Parquet files of query molecules.

CSV files are UTF-8 with a header and double-quote quoting. If a file has an unclosed quote or a record
with too many fields, the whole file is reparsed with quoting disabled. An unreadable file gets an
error status and does not affect the other files.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from molkin.kernels.uploads import decode_files

IS_ACCEPTED = "record_no > 0 and reason is null"
IS_SKIPPED_FILE = "status not in ('ok', 'quotes_off')"

_DECODED_SCHEMA = """
    molecule_name string, smiles string, is_overlong boolean,
    file_name string, n_bytes bigint, status string, record_no int
"""


class DecodedUploads(NamedTuple):
    """Decoded files. ``rows`` has one status row per file (``record_no`` 0) and one row per record."""

    rows: DataFrame

    def accepted(self, *extra_columns: str) -> DataFrame:
        """Return the records that have a name and a SMILES string. Neither value is modified or validated."""
        return self.rows.filter(IS_ACCEPTED).select(
            "file_name", "record_no", "molecule_name", "smiles", *extra_columns
        )

    def rejected(self) -> DataFrame:
        """Return the rejected records with their ``reason``: ``overlong`` or ``incomplete``."""
        records = self.rows.filter("reason is not null")
        return records.select(
            "file_name", "record_no", "molecule_name", "smiles", "reason"
        )

    def skipped_files(self) -> DataFrame:
        """Return the files that were skipped entirely, with their status as the ``reason``."""
        return self.rows.filter(IS_SKIPPED_FILE).selectExpr(
            "file_name", "status as reason"
        )

    def report(self) -> DataFrame:
        """Return each file's status and its counts of accepted, overlong and incomplete records."""
        return self.rows.groupBy("file_name", "status").agg(
            F.count_if(F.expr(IS_ACCEPTED)).alias("n_accepted"),
            F.count_if(F.col("reason") == "overlong").alias("n_overlong"),
            F.count_if(F.col("reason") == "incomplete").alias("n_incomplete"),
        )


def decode_uploads(files: DataFrame) -> DecodedUploads:
    """Decode a DataFrame of ``file_name`` and ``content``. Each file is decoded in the task that reads it."""
    is_complete = F.expr("coalesce(molecule_name != '' and smiles != '', false)")
    reason = F.when(F.col("is_overlong"), "overlong").when(
        (F.col("record_no") > 0) & ~is_complete, "incomplete"
    )
    decoded = files.select("file_name", "content").mapInArrow(
        decode_files, _DECODED_SCHEMA
    )
    return DecodedUploads(decoded.withColumn("reason", reason).drop("is_overlong"))
