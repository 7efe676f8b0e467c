"""Pack consecutive lines of a score list into one row per chunk, or reduce them to their top lines."""

from collections.abc import Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def pack_chunks(
    batches: Iterator[pa.RecordBatch], with_csv: bool
) -> Iterator[pa.RecordBatch]:
    """Pack each source's consecutive lines within a batch into one row.

    The row holds ``source_id``, the first line's ``score`` and ``target_id``, all ``lines``, and
    their ``csv`` text (null unless ``with_csv`` is set).
    """
    for batch in filter(len, batches):
        offsets = _run_offsets(batch["source_id"])
        lines = pa.ListArray.from_arrays(
            offsets, batch.drop_columns("source_id").to_struct_array()
        )
        csv_texts = (
            chunks_as_csv(lines) if with_csv else pa.nulls(len(lines), pa.string())
        )
        first_lines = batch.select(["source_id", "score", "target_id"]).take(
            offsets[:-1]
        )
        yield first_lines.append_column("lines", lines).append_column("csv", csv_texts)


def chunks_as_csv(chunks: pa.ListArray) -> pa.Array:
    """The ``target_id, score`` of each chunk's lines as CSV text, without the last line's end."""
    lines = chunks.flatten()
    ids = lines.field("target_id").cast(pa.string())
    scores = lines.field("score").cast(pa.string())
    quoted_ids = pc.binary_join_element_wise(
        '"', pc.replace_substring(ids, '"', '""'), '"', ""
    )
    ids = pc.if_else(pc.match_substring_regex(ids, r'^$|[",\r\n]'), quoted_ids, ids)
    offsets = pc.subtract(chunks.offsets, chunks.offsets[0])
    return pc.binary_join(
        pa.ListArray.from_arrays(
            offsets, pc.binary_join_element_wise(ids, scores, ",")
        ),
        "\n",
    )


def best_lines(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[pa.RecordBatch]:
    """Yield the top ``n`` of each run of lines with the same ``path``. ``n_lines`` sums to the run's line count."""
    chunks = (
        batch[start:end]
        for batch in batches
        for start, end in pairwise(_run_offsets(batch["path"]))
    )
    for _, file_chunks in groupby(chunks, lambda chunk: chunk["path"][0].as_py()):
        top_lines, n_lines = None, 0
        for chunk in file_chunks:
            top_lines = _take_top_n(
                chunk if top_lines is None else pa.concat_batches([top_lines, chunk]), n
            )
            n_lines += len(chunk)
        yield top_lines.append_column(
            "n_lines", pa.array([n_lines] + [0] * (len(top_lines) - 1))
        )


def _take_top_n(lines: pa.RecordBatch, n: int) -> pa.RecordBatch:
    """Return the top ``n`` lines by descending score, then id. As in Spark, NaN ranks highest and null lowest."""
    is_nan = pc.is_nan(lines["score"])
    nan_null_rank = is_nan.cast(pa.int8()).fill_null(-1)
    score = pc.if_else(is_nan.fill_null(True), 0.0, lines["score"])
    sort_keys = pa.record_batch(
        {"kind": nan_null_rank, "score": score, "id": lines["target_id"]}
    )
    sort_order = [("kind", "descending"), ("score", "descending"), ("id", "ascending")]
    return lines.take(pc.select_k_unstable(sort_keys, n, sort_order))


def _run_offsets(values: pa.Array) -> np.ndarray:
    return np.append(0, pc.run_end_encode(values).run_ends).astype(np.int32)
