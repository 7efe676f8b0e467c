"""Queries that run each operator with production settings on a table directory, returning one report row per input."""

import hashlib
import uuid
from collections.abc import Iterator
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from molkin.llm.chat_format import INSTRUCTION_FORMAT, format_conversations
from molkin.llm.columns import text_slices
from molkin.llm.decontamination import find_contamination
from molkin.llm.jaccard_join import similarity_links
from molkin.llm.license_scan import scan_licenses
from molkin.llm.mixing import MixPlan, cyclic_weights, plan_mix
from molkin.llm.quality import evaluate_quality
from molkin.llm.secret_scan import BASE_RULES, FORMAT_RULES, find_secrets
from molkin.llm.token_counts import TokenizerFile, count_tokens
from molkin.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from molkin.llm.warc import read_archives, write_archives
from molkin.sources.warehouse import Warehouse

TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 2_048

_CONVERSATION_DIGESTS_SCHEMA = """
    conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the 2,048-token context window."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"),
        TokenizerFile.load(TOKENIZER, tokenizer_dir),
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's declared licenses, comma-separated, and their most restrictive category."""
    scanned = scan_licenses(read_table(spark, data_dir, "documents"))
    return scanned.select(
        "doc_id",
        F.array_join("licenses", ",").alias("licenses"),
        "category",
        "n_license_sentences",
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's link count and connected component at 85% Jaccard similarity of four-word shingles."""
    return similarity_links(
        read_table(spark, data_dir, "documents"), width=4, percent=85
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations, parse them back and compute digests to verify that no turn or response is altered or lost.

    ``turns_sha256`` covers the role and text of each turn, each followed by a newline. ``loss_sha256`` and
    ``loss_chars`` cover the unescaped text under the loss mask. Multi-part conversations are hashed
    incrementally, one part at a time and in order.
    """
    formatted = format_conversations(conversations)
    multipart = (
        formatted.where("n_parts > 1")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    schema = StructType.fromDDL(_CONVERSATION_DIGESTS_SCHEMA)
    row_type = pa.struct(to_arrow_schema(schema))

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for chunk in text_slices(batch["text"])
            for row in batch[chunk].to_pylist()
        )
        results = (
            (conv_id, *_compute_round_trip_digests(group))
            for conv_id, group in groupby(rows, lambda row: row["conv_id"])
        )
        for result_batch in batched(results, 10_000):
            yield pa.RecordBatch.from_struct_array(pa.array(result_batch, row_type))

    return (
        formatted.where("n_parts = 1")
        .mapInArrow(hash_batches, schema)
        .union(multipart.mapInArrow(hash_batches, schema))
    )


def _compute_round_trip_digests(
    parts: Iterator[dict],
) -> tuple[int, str, int, str, int]:
    n_turns = 0
    turns_hash = hashlib.sha256()
    loss_chars = 0
    loss_hash = hashlib.sha256()
    formatted_chars = 0
    for part in parts:
        formatted_chars += len(part["text"])
        for role, text in INSTRUCTION_FORMAT.read_turns(part["text"]):
            n_turns += 1
            turns_hash.update(f"{role}\n{text}\n".encode())
        for span in part["loss_spans"]:
            loss_text = INSTRUCTION_FORMAT.unescape(
                part["text"][span["start"] : span["end"]]
            )
            loss_chars += len(loss_text)
            loss_hash.update(loss_text.encode())
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a benchmark 10-gram, and summarize the matching benchmark items."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("bigint").alias("n_hit"),
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(
            F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ","),
            256,
        ).alias("items_sha256"),
        "contaminated",
    )


def standard_mix(documents: DataFrame) -> MixPlan:
    """Plan a mix of 1.5x the corpus size, with cyclic source weights 5, 2, 1 and at most two passes per source."""
    return plan_mix(
        documents, cyclic_weights(documents, (5, 2, 1)), share=1.5, max_passes=2
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words `standard_mix` takes from each document, with its source's size and target."""
    report = standard_mix(read_table(spark, data_dir, "documents")).documents
    return report.select("doc_id", "size", "source_size", "target", "taken", "source")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word and repetition counts, and whether it passes the rule and compression filters."""
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    evaluated = evaluate_quality(read_table(spark, data_dir, "documents"))
    return evaluated.select(
        "doc_id", *count_columns, "base_failed", "kept", "ratio", "reason"
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as kind:start:end, with counts and a digest of the base rule matches.

    Base rule spans cover the whole match, so the span of an assignment starts at the variable name.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        return F.array_join(
            F.transform(
                secrets, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    base_kinds = [rule.kind for rule in BASE_RULES]
    rules = [*(rule._replace(spans_context=True) for rule in BASE_RULES), *FORMAT_RULES]
    return find_secrets(read_table(spark, data_dir, "documents"), rules).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files in a new directory under ``output_dir`` and read back their record metadata."""
    archive_dir = f"{Warehouse(spark, output_dir).root}/archives-{uuid.uuid4().hex}"
    write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    return read_archives(spark, archive_dir).selectExpr(
        "bigint(headers['warc-page-id']) as page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "bigint(headers['warc-refers-to-page-id']) as refers_to",
    )


def is_held_out() -> Column:
    """Return a predicate for the deterministic 20% of ids whose labels are held out to measure accuracy."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def standard_toxicity_model(documents: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a toxicity model, excluding the held-out labels."""
    return train_toxicity(
        documents,
        read_table(documents.sparkSession, data_dir, "labels").where(~is_held_out()),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and prediction, and whether its label was held out from training."""
    documents = read_table(spark, data_dir, "documents")
    scored = score_toxicity(documents, standard_toxicity_model(documents, data_dir))
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )
