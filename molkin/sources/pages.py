"""Parse raw responses from a paginated API.

A response is valid if its HTTP status is below 400 and its body is a well-formed JSON object with an
array under the key ``<endpoint>s``. The objects in that array are the page's records.
"""

import zlib
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from molkin.functions.evaluation import evaluate_once
from molkin.functions.json_text import (
    get_array_member,
    parse_object_fields,
    protect_literals,
    restore_key,
    restore_literals,
)

# Endpoints ingested into the warehouse, mapped to their record ID fields.
ID_FIELDS = {"molecule": "molecule_id", "id_lookup": "entity_id"}

LINEAGE_COLUMNS = ("fetch_id", "page_offset", "record_no")

_FIELD_METADATA_KEY = "json_field"
_PAGE_FILE_PATTERN = r"([^/]+)/(\d+)-(\d+)\.json\z"


def is_page_file() -> Column:
    return F.col("file_name").rlike(_PAGE_FILE_PATTERN)


def responses_from_files(files: DataFrame) -> DataFrame:
    """Build responses from the ``file_name, uploaded_at, content`` of ``<endpoint>/<offset>-<limit>.json`` files.

    The file modification time is used as the fetch ID, so a page that is saved again is treated as newer.
    """
    return files.filter(is_page_file()).select(
        F.unix_micros("uploaded_at").alias("fetch_id"),
        F.regexp_extract("file_name", _PAGE_FILE_PATTERN, 1).alias("endpoint"),
        F.regexp_extract("file_name", _PAGE_FILE_PATTERN, 2)
        .try_cast("bigint")
        .alias("page_offset"),
        F.regexp_extract("file_name", _PAGE_FILE_PATTERN, 3)
        .try_cast("int")
        .alias("page_limit"),
        F.lit(1).alias("attempt"),
        F.col("uploaded_at").alias("fetched_at"),
        F.lit(200).alias("http_status"),
        F.col("content").cast("string").alias("body"),
    )


def count_elements() -> Column:
    """Return the length of a response's array, which is null if and only if the response is invalid."""
    return F.array_size(_parse_elements(F.col("body")))


def with_elements(responses: DataFrame) -> DataFrame:
    """Add ``elements``, the array as JSON strings with protected literals. It is null iff the response is invalid."""
    return responses.withColumn(
        "elements", evaluate_once(_parse_elements(protect_literals(F.col("body"))))
    )


def explode_records(responses: DataFrame) -> DataFrame:
    """Explode the objects in ``elements`` into a 1-based ``record_no`` and a ``record`` with protected literals."""
    elements = responses.select(
        "*", F.posexplode("elements").alias("record_no", "record")
    ).drop("elements")
    return elements.filter(is_record(F.col("record"))).withColumn(
        "record_no", F.col("record_no") + 1
    )


def is_record(element: Column) -> Column:
    return element.startswith("{")


def infer_field_names(records: DataFrame) -> list[str]:
    """Infer the table's field names from the keys of all records, since the first record may lack some."""
    keys = records.select(
        F.explode(F.json_object_keys("record")).alias("key")
    ).distinct()
    return sorted(row.key for row in keys.collect())


def extract_string_columns(
    records: DataFrame,
    fields: Iterable[str],
    passthrough_columns: Sequence[str],
    existing_columns: Iterable[str] = (),
) -> DataFrame:
    """Select ``passthrough_columns`` plus one string column per field, keeping nested values as JSON.

    Spark column names are case-insensitive. A field that collides with a passthrough column, an earlier field
    or the target table's ``existing_columns`` gets a hash suffix; `get_source_field` returns the original name.
    """
    fields = list(dict.fromkeys(fields))
    reserved_names = {name.lower(): name for name in existing_columns} | dict.fromkeys(
        name.lower() for name in passthrough_columns
    )
    columns = []
    for i, field in enumerate(map(restore_key, fields)):
        is_available = (
            bool(field) and reserved_names.setdefault(field.lower(), field) == field
        )
        name = field if is_available else f"{field}_{zlib.crc32(field.encode()):08x}"
        columns.append(
            restore_literals(F.col(f"_{i}")).alias(
                name, metadata={_FIELD_METADATA_KEY: field}
            )
        )
    if not columns:
        return records.select(*passthrough_columns)
    values = F.json_tuple("record", *fields).alias(
        *(f"_{i}" for i in range(len(fields)))
    )
    return records.select(*passthrough_columns, values).select(
        *passthrough_columns, *columns
    )


def get_source_field(df: DataFrame, column: str) -> str:
    """Return the original JSON key of a column produced by `extract_string_columns`."""
    return df.schema[column].metadata.get(_FIELD_METADATA_KEY, column)


def _parse_elements(body: Column) -> Column:
    # Unknown endpoints are also supported, at the cost of parsing the body twice.
    elements = get_array_member(body, F.concat("endpoint", F.lit("s")))
    for endpoint in ID_FIELDS:
        page = parse_object_fields(body, [f"{endpoint}s"], ArrayType(StringType()))
        elements = F.when(
            F.col("endpoint") == endpoint, page[f"{endpoint}s"]
        ).otherwise(elements)
    return F.when(F.col("http_status") < 400, elements)
