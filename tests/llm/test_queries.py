"""Test the reports and pipeline on the sample tables, and the pipeline on synthetic and edge-case rows."""

import hashlib
import random
import re
import zlib

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from molkin.frames import create_local_df
from molkin.llm import queries, queries_sql
from molkin.operators.staging import stage
from tests.helpers import assert_same_rows, read_input_rows
from tests.llm.corpus import (
    LONG_TEXT,
    collect_by_id,
    generate_text,
    with_clashing_columns,
)


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.jaccard_join, queries_sql.SHINGLE_COMPONENTS),
        (queries.decontamination, queries_sql.BENCHMARK_HITS),
        (queries.warc_round_trip, queries_sql.ARCHIVED_PAGES),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_reports_match_reference_sql(spark, sample_dir, query, sql):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "pages"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{sample_dir}/{name}.parquet'"
            )
        expected = connection.sql(sql)
        result_df = query(spark, sample_dir)
        assert result_df.columns == expected.columns
        assert_same_rows(result_df.collect(), expected.fetchall())


def test_secret_report_counts_and_hashes_base_spans(spark, sample_dir):
    assignment_pattern = r"""(?ia)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 8),
        ("access", "(AKIA[A-Z0-9]+)", 16),
        ("hex", "([0-9a-f]+)", 32),
    ]

    def build_expected_row(text):
        spans_by_rule = [
            [m.span() for m in re.finditer(pattern, text) if len(m[1]) >= min_length]
            for _, pattern, min_length in rules
        ]
        spans = sorted(
            (start, rule_index, end)
            for rule_index, rule_spans in enumerate(spans_by_rule)
            for start, end in rule_spans
        )
        serialized_spans = ",".join(
            f"{rules[rule_index][0]}:{start}:{end}" for start, rule_index, end in spans
        )
        return (
            *map(len, spans_by_rule),
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
        )

    report = collect_by_id(
        queries.secret_scan(spark, sample_dir),
        "n_assign",
        "n_access",
        "n_hex",
        "base_sha256",
    )
    assert report == {
        row["doc_id"]: build_expected_row(row["text"])
        for row in read_input_rows(sample_dir, "documents")
    }


def test_secret_report_assignment_span_starts_at_key_name(spark, tmp_path):
    # These are fake test credentials.
    spans = {
        f'é Token = "{"0a" * 16}"': "assign:2:43,hex:11:43",
        "passwd:12345678": "assign:0:15",
    }
    spans |= {"password = 1234567": "", None: ""}
    report = collect_by_id(
        queries.secret_scan(spark, write_corpus(tmp_path, spans, "item")),
        "spans",
        "base_sha256",
    )
    assert report == {
        n: (text, hashlib.sha256(text.encode()).hexdigest())
        for n, text in enumerate(spans.values())
    }


def test_toxicity_is_accurate_on_held_out_labels(spark, sample_dir):
    report = collect_by_id(
        queries.toxicity_scores(spark, sample_dir), "held_out", "predicted"
    )
    assert all(
        held_out == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, (held_out, _) in report.items()
    )
    held_out = [
        row for row in read_input_rows(sample_dir, "labels") if report[row["doc_id"]][0]
    ]
    toxic_ids = {row["doc_id"] for row in held_out if row["toxic"]}
    flagged_ids = {row["doc_id"] for row in held_out if report[row["doc_id"]][1]}
    assert flagged_ids <= toxic_ids and len(flagged_ids) >= 0.8 * len(toxic_ids)


def write_corpus(output_dir, texts, benchmark_text):
    rows = [
        (n, text, None, "ab"[n % 2] if text else None, len(text or ""))
        for n, text in enumerate(texts)
    ]
    schema = {
        "doc_id": pa.int64(),
        **dict.fromkeys(["text", "lang", "source"], pa.string()),
        "n_chars": pa.int64(),
    }
    tables = {
        "documents": pa.Table.from_struct_array(pa.array(rows, pa.struct(schema))),
        "benchmark": pa.table({"item_id": [1], "text": [benchmark_text]}),
        "labels": pa.table(
            {"doc_id": range(60), "toxic": [int(n < 12) for n in range(60)]}
        ),
    }
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def test_each_stage_removes_only_targeted_content(spark, tmp_path):
    # The insults and the password are synthetic test data.
    rng = random.Random(14)
    texts = [
        generate_text(rng, 150) + " pathetic idiot" * (doc_id < 12)
        for doc_id in range(80)
    ]
    item = generate_text(rng, 20)
    texts += [
        texts[20],
        texts[21] + " more",
        f"{generate_text(rng, 99)} {item}",
        "my password=made-up-1",
        None,
        "",
        LONG_TEXT,
    ]
    data_dir = write_corpus(tmp_path, texts, item)

    documents_df = with_clashing_columns(
        queries.read_table(spark, data_dir, "documents")
    )
    columns, remaining = documents_df.columns, dict(enumerate(texts))
    for (name, apply_stage), removed_ids in zip(
        corpus_pipeline.STAGES, [range(12), [80, 81], [82], []]
    ):
        documents_df = stage(apply_stage(spark, documents_df, data_dir))
        remaining = {
            doc_id: text
            for doc_id, text in remaining.items()
            if doc_id not in removed_ids
        }
        remaining |= {83: "my password=[REDACTED]"} if name == "secrets" else {}
        assert (
            documents_df.columns == columns
            and collect_by_id(documents_df, "text") == remaining
        )
    assert collect_by_id(documents_df, "n_chars", "score", "secrets")[83] == (
        22,
        "mine",
        "mine",
    )

    source_totals_df = (
        corpus_pipeline.mix_sources(spark, documents_df, data_dir)
        .groupBy("source")
        .sum("n_words")
    )
    word_counts = [
        sum(
            len((text or "").split())
            for doc_id, text in remaining.items()
            if doc_id % 2 == parity
        )
        for parity in (0, 1)
    ]
    assert dict(source_totals_df.collect()) == pytest.approx(
        {"a": 1.5 * sum(word_counts) - 2 * word_counts[1], "b": 2 * word_counts[1]},
        abs=0.5,
    )


def test_pipeline_handles_empty_input(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(tmp_path, [], "item")).collect() == []
    )


def test_stages_handle_duplicate_rows_and_nulls_in_every_column(spark, tmp_path):
    rows = [(1, "said twice", "en", "a", 10)] * 2 + [
        (None, "without any id", None, None, None),
        (None,) * 5,
    ]
    documents_df = create_local_df(
        spark,
        rows,
        "doc_id bigint, text string, lang string, source string, n_chars bigint",
    )
    *filter_stages, (_, mix_sources) = corpus_pipeline.STAGES
    data_dir = write_corpus(tmp_path, [], "item")
    for _, apply_stage in filter_stages:
        documents_df = stage(apply_stage(spark, documents_df, data_dir))
    assert_same_rows(documents_df.collect(), rows[1:])
    assert dict(
        mix_sources(spark, documents_df, data_dir)
        .groupBy("source")
        .sum("n_words")
        .collect()
    ) == {"a": 4, None: 4}
