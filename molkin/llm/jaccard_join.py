"""Cluster documents with an exact Jaccard similarity self-join on their sets of word shingles.

`partition_signatures` explains why there are no false negatives, `jaccard_candidates` builds the index, and
`jaccard_verification` verifies the candidates.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from molkin.frames import quoted
from molkin.llm.columns import text_or_empty
from molkin.llm.jaccard_candidates import profile_shingle_sets, find_candidate_groups
from molkin.llm.jaccard_verification import (
    find_link_components,
    find_and_count_links,
    find_spanning_links,
)
from molkin.llm.screened_join import bloom_filtered_join
from molkin.operators.latest import latest
from molkin.operators.skew import broadcast_or_salted_join
from molkin.operators.staging import stage, stage_measured

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80


def similarity_components(
    documents: DataFrame,
    width: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_PERCENT,
    chunk_shingles: int = 262_144,
    max_long_lists: int = 500_000,
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id`` per row, labelling each connected component by its minimum id.

    Words are split on ASCII whitespace, and only ASCII letters are lowercased. A text's shingles are its distinct
    n-grams of ``width`` words; a shorter text is a single shingle. Two texts are linked if their Jaccard
    similarity is at least ``percent`` percent. A null or blank text has no shingles and no links.

    Ids are integers. Rows with the same id are treated as one document with the links of all its texts.
    A row with a null id has no links and a null component. Other columns are ignored, and empty
    input returns no rows. The last two parameters bound memory and do not affect the result.
    """
    return _self_join(
        documents, width, percent, chunk_shingles, max_long_lists, count_links=False
    )


def similarity_links(
    documents: DataFrame,
    width: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_PERCENT,
    chunk_shingles: int = 262_144,
    max_long_lists: int = 500_000,
) -> DataFrame:
    """Return `similarity_components` plus ``n_links``, the exact number of other rows linked to each row's text.

    Every duplicate counts, even under the same id. Rows with a null id or no words have no links and are not
    counted. Exact duplicates are compared once, but a group of near-duplicates takes quadratic work, in bounded tiles.
    """
    return _self_join(
        documents, width, percent, chunk_shingles, max_long_lists, count_links=True
    )


def _self_join(
    documents: DataFrame,
    width: int,
    percent: int,
    chunk_shingles: int,
    max_long_lists: int,
    count_links: bool,
) -> DataFrame:
    if width < 1 or not 0 < percent <= 100:
        raise ValueError(
            "Shingles need at least one word, and the similarity must be from 1 to 100 percent."
        )
    texts = documents.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), text_or_empty().alias("text")
    )
    profile = stage_measured(
        profile_shingle_sets(texts, width, percent),
        n_shingles=F.zeroifnull(F.sum("n_shingles")),
    )
    doc_stats = profile.rows.filter("digest is not null")
    signature_counts = profile.rows.filter("digest is null")

    linkable = doc_stats.filter("n_shingles > 0 and doc_id is not null")
    texts = texts.filter("doc_id is not null")
    canonical_docs = stage(
        linkable.groupBy("digest", "n_shingles").agg(
            F.min("doc_id").alias("b"), F.count("*").alias("n")
        )
    )
    duplicate_digests = stage_measured(
        canonical_docs.filter("n > 1").select("digest", "b")
    )
    duplicate_links = (
        broadcast_or_salted_join(linkable, duplicate_digests, "digest")
        .selectExpr("doc_id as a", "b")
        .filter("a != b")
    )

    members = find_candidate_groups(
        texts,
        signature_counts,
        profile.measures["n_shingles"],
        width,
        percent,
        max_long_lists,
    )
    shingle_counts = canonical_docs.groupBy(F.col("b").alias("doc_id")).agg(
        F.sum("n_shingles").alias("n_shingles")
    )
    members = members.join(shingle_counts, "doc_id")
    doc_rows = doc_stats.select("doc_id", "n_shingles", "digest")
    if not count_links:
        links = find_spanning_links(members, texts, width, percent, chunk_shingles)
        return _with_component_id(doc_rows.drop("digest"), links.union(duplicate_links))

    canonical_docs = canonical_docs.selectExpr("b as doc_id", "digest", "n")
    links, partial_counts = find_and_count_links(
        members, texts, canonical_docs, width, percent, chunk_shingles
    )
    partial_counts = partial_counts.union(
        canonical_docs.filter("n > 1").selectExpr("digest", "n - 1")
    )
    link_counts = stage_measured(
        partial_counts.groupBy("digest").agg(F.sum("n_links").alias("n_links"))
    )
    joined = broadcast_or_salted_join(
        _with_component_id(doc_rows, links.union(duplicate_links)),
        link_counts,
        "digest",
        "left",
    )
    n_links = F.zeroifnull(F.when(F.isnotnull("doc_id"), F.col("n_links")))
    return joined.select(
        "doc_id", "n_shingles", "component_id", n_links.alias("n_links")
    )


def _with_component_id(df: DataFrame, links: DataFrame) -> DataFrame:
    components = stage(find_link_components(stage(links)))
    min_doc_ids = stage_measured(
        components.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    )
    labels = stage_measured(
        broadcast_or_salted_join(components, min_doc_ids, "component").drop("component")
    )
    labelled = broadcast_or_salted_join(df, labels, "doc_id", "left")
    return labelled.withColumn("component_id", F.coalesce("component_id", "doc_id"))


def drop_near_duplicates(
    documents: DataFrame, width: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT
) -> DataFrame:
    """Keep the document with the minimum id in each of the `similarity_components`, preserving all columns.

    If several rows share that id, keep one with the greatest text. All rows with a null id are kept.
    """
    id_counts = (
        similarity_components(documents, width, percent)
        .groupBy("doc_id", "component_id")
        .count()
    )
    duplicates = id_counts.filter(
        "doc_id is not null and (doc_id != component_id or count > 1)"
    )
    duplicates = stage(
        duplicates.selectExpr("doc_id", "doc_id = component_id as stays_once")
    )

    retained_docs = bloom_filtered_join(
        documents, stage_measured(duplicates.select("doc_id")), "doc_id", "left_anti"
    )
    repeated_ids = stage_measured(duplicates.filter("stays_once").select("doc_id"))
    if not repeated_ids.n_rows:
        return retained_docs
    row_struct = F.struct([quoted(name) for name in documents.columns]).alias("row")
    repeated_docs = bloom_filtered_join(
        documents, repeated_ids, "doc_id", "left_semi"
    ).select("doc_id", row_struct)
    return retained_docs.union(
        latest(repeated_docs, ["doc_id"], "row.text").select("row.*")
    )
