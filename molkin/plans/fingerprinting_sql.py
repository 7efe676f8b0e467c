"""DuckDB SQL equivalents of the fingerprint jobs."""

IS_VALID_FINGERPRINT = "coalesce(length(fingerprint) = 2048 AND regexp_full_match(fingerprint, '[01]+'), false)"

LIBRARY_CTE = f"""
valid_rows AS MATERIALIZED (SELECT * FROM fingerprints WHERE {IS_VALID_FINGERPRINT}),
library AS (
    SELECT molecule_id, chunk_no, fingerprint, fingerprint::BIT AS bits FROM valid_rows
    QUALIFY row_number() OVER (PARTITION BY molecule_id ORDER BY chunk_no DESC) = 1)
"""

# Expects a ``structures`` relation with the columns ``molecule_id`` and ``canonical_smiles``.
TOKEN_LIBRARY_CTE = r"""
tokenised AS (
    SELECT *, regexp_extract_all(canonical_smiles, '\[[^\]]*\]|Cl|Br|%\d\d|[BCNOPSFIbcnops0-9=#:/\\().-]') AS tokens
    FROM structures),
placed AS (
    SELECT molecule_id, tokens, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place FROM tokenised),
depths AS (
    SELECT *, sum((token = '(')::INT - (token = ')')::INT) OVER (PARTITION BY molecule_id ORDER BY place) AS depth
    FROM placed),
checked AS (
    SELECT molecule_id, canonical_smiles, CASE
        WHEN coalesce(canonical_smiles, '') = '' THEN 'missing'
        WHEN array_to_string(tokens, '') IS DISTINCT FROM canonical_smiles THEN 'bad_character'
        WHEN molecule_id IN (SELECT molecule_id FROM depths WHERE depth < 0 OR place = len(tokens) AND depth > 0)
            THEN 'parentheses'
        WHEN molecule_id IN (
            SELECT molecule_id FROM placed WHERE regexp_full_match(token, '%?\d+')
            GROUP BY molecule_id, token HAVING count(*) % 2 = 1) THEN 'open_ring'
        END AS reason
    FROM tokenised),
hashed AS (
    SELECT molecule_id, md5(array_to_string(tokens[greatest(place - radius, 1):place + radius], ' ')) AS digest
    FROM (SELECT *, unnest([0, 1, 2]) AS radius FROM placed) JOIN checked USING (molecule_id) WHERE reason IS NULL),
token_library AS (
    SELECT molecule_id, bitstring_agg(place, 0, 2047)::VARCHAR AS fingerprint, count(DISTINCT place)::INT AS n_set
    FROM (SELECT molecule_id, ('0x' || digest[:8])::BIGINT % 2048 AS place FROM hashed) GROUP BY molecule_id)
"""

TOKEN_FINGERPRINTS = f"WITH structures AS (FROM compound_structures), {TOKEN_LIBRARY_CTE} FROM token_library"

SMILES_ERRORS = f"WITH structures AS (FROM compound_structures), {TOKEN_LIBRARY_CTE} FROM checked WHERE reason IS NOT NULL"

PACKED_LIBRARY = f"""
WITH {LIBRARY_CTE}
SELECT molecule_id, chunk_no,
       [reverse(substr(fingerprint, 64 * word + 1, 64))::BIT::BIGINT FOR word IN range(32)] AS words,
       bit_count(bits)::INT AS n_set
FROM library
"""

FOLDED_LIBRARY = f"""
WITH {LIBRARY_CTE},
halves AS (SELECT molecule_id, fingerprint[:1024]::BIT AS low, fingerprint[1025:]::BIT AS high FROM library)
SELECT molecule_id, (low | high)::VARCHAR AS folded, bit_count(low | high)::INT AS n_set,
       bit_count(low & high)::INT AS n_collisions
FROM halves
"""

SIGN_BITS = """
SELECT vec_id, array_to_string(signs, '') AS fingerprint, list_sum(signs)::INT AS n_set
FROM (SELECT vec_id, [coalesce(x > 0 AND NOT isnan(x), false)::INT FOR x IN embedding] AS signs FROM embeddings)
WHERE len(signs) > 0
"""
