"""DuckDB reference queries for the reports that can be computed entirely in SQL."""

SHINGLE_COMPONENTS = r"""
with recursive texts as (
    select doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) as words
    from documents
), shingles as (
    select distinct doc_id,
        unnest([array_to_string(words[i:i + 3], ' ') for i in range(1, greatest(len(words) - 2, 2))]) as shingle
    from texts where len(words) > 0
), sizes as (
    select doc_id, count(shingle) as n_shingles from texts left join shingles using (doc_id) group by doc_id
), intersections as (
    select a.doc_id as a, b.doc_id as b, count(*) as n from shingles a join shingles b using (shingle) group by all
), links as (
    select a, b from intersections join sizes x on a = x.doc_id join sizes y on b = y.doc_id
    where 100 * n >= 85 * (x.n_shingles + y.n_shingles - n)
), reached(doc_id, other) as (
    select doc_id, doc_id from sizes union select doc_id, b from reached join links on other = a
), degrees as (
    select doc_id, count(b) as n_links from sizes left join (from links where a != b) on doc_id = a group by doc_id
)
select doc_id, n_shingles, min(other) as component_id, n_links
from sizes join reached using (doc_id) join degrees using (doc_id) group by all
"""

BENCHMARK_HITS = r"""
with texts as (
    select is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) as words
    from (
        select false as is_item, doc_id as id, text from documents union all select true, item_id, text from benchmark
    )
), widths as (
    select distinct least(len(words), 10) as width from texts where is_item and len(words) > 0
), runs as (
    select is_item, id, width, unnest(range(1, len(words) - width + 2)) as place,
        unnest([array_to_string(words[i:i + width - 1], ' ') for i in range(1, len(words) - width + 2)]) as run
    from texts, widths where not is_item or width = least(len(words), 10)
), occurrences as (
    select d.id, i.id::varchar as item, unnest(range(d.place, d.place + d.width)) as word
    from runs d join runs i using (run) where i.is_item and not d.is_item
), hits as (
    select id, count(distinct word) as n_hit, count(distinct item) as n_items,
        string_agg(distinct item, ',' order by item) as items
    from occurrences group by id
)
select id as doc_id, len(words) as n_words, coalesce(n_hit, 0) as n_hit, coalesce(n_items, 0) as n_items,
    sha256(coalesce(items, '')) as items_sha256, hits.n_hit is not null as contaminated
from texts left join hits using (id) where not is_item
"""

ARCHIVED_PAGES = """
with payloads as (
    select page_id, strlen(coalesce(html, '')) as payload_bytes, sha1(coalesce(html, '')) as payload_digest,
        case when strlen(html) >= 1000 then nullif(max(page_id) over (partition by html), page_id) end as refers_to
    from pages
)
select page_id, payload_bytes, payload_digest, if(refers_to is null, 'response', 'revisit') as record_type, refers_to
from payloads
"""
