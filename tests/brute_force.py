"""Brute-force reference implementations of jobs with no SQL equivalent. Each takes a data directory and returns rows."""

import hashlib
import io
import re
from collections import Counter, defaultdict
from functools import cache

import pyarrow as pa
import pyarrow.parquet as pq

from molkin.plans import (
    dictionary_sql,
    extraction_sql,
    fingerprinting_sql,
    ingest_sql,
    mart_sql,
)
from molkin.schemas import TIE_FLAG
from tests.helpers import to_bit_string, read_input_rows, run_sql, to_tuples
from tests.plain_morgan import morgan_bits

_CSV_FIELD = re.compile(r'(?:"((?:[^"]|"")*)"|(?!")([^,\r\n]*))(,|\r?\n|\Z)')


def tanimoto(a: int, b: int) -> float | None:
    return (a & b).bit_count() / (a | b).bit_count() if a | b else None


@cache
def stored_library(data_dir) -> dict[str, int]:
    rows = sorted(
        read_input_rows(data_dir, "fingerprints"), key=lambda row: row["chunk_no"]
    )
    valid_rows = (
        row for row in rows if re.fullmatch("[01]{2048}", row["fingerprint"] or "")
    )
    return {row["molecule_id"]: int(row["fingerprint"][::-1], 2) for row in valid_rows}


def rank_targets(source: int, library: dict[str, int]) -> list[tuple[str, float]]:
    scores = [
        (target, tanimoto(source, bits))
        for target, bits in library.items()
        if source | bits
    ]
    return sorted(scores, key=lambda entry: (-entry[1], entry[0]))


def top_ten(source: int, library: dict[str, int]) -> list[tuple]:
    ranked = rank_targets(source, library)
    excluded_scores = {score for _, score in ranked[10:]}
    return [
        (target, score, rank, score in excluded_scores)
        for rank, (target, score) in enumerate(ranked[:10], 1)
    ]


def _parse_quoted_csv(text):
    lines, fields, position = [], [], 0
    while position < len(text) or fields:
        if not (match := _CSV_FIELD.match(text, position)):
            return None
        quoted, unquoted, delimiter = match.groups()
        if fields or quoted is not None or unquoted or delimiter == ",":
            fields.append(unquoted if quoted is None else quoted.replace('""', '"'))
        if fields and delimiter != ",":
            lines, fields = [*lines, fields], []
        position = match.end()
    return lines


def _parse_upload(file_name, content):
    """Return the file's status and, for each record, a (name, SMILES) pair or a rejection reason."""
    if not content or not file_name.endswith((".csv", ".parquet")):
        return "unsupported" if content else "empty", []
    status = "ok"
    try:
        if file_name.endswith(".parquet"):
            table = pq.read_table(io.BytesIO(content))
            lines = [table.column_names, *to_tuples(table)]
        else:
            lines = _parse_quoted_csv(text := content.decode("utf-8-sig"))
            if lines is None or any(len(line) > len(lines[0]) for line in lines):
                status, lines = "quotes_off", [
                    line.split(",") for line in re.split("\r?\n", text) if line
                ]
    except ValueError:
        return "unreadable", []
    if not lines or not {"Molecule Name", "SMILES"} <= set(lines[0]):
        return "missing_columns", []
    records = []
    for line in lines[1:]:
        pair = tuple(map(dict(zip(lines[0], line)).get, ["Molecule Name", "SMILES"]))
        records.append(
            "overlong"
            if len(line) > len(lines[0])
            else pair if all(pair) else "incomplete"
        )
    return status, records


def uploads(data_dir):
    return {
        row["file_name"]: _parse_upload(row["file_name"], row["content"])
        for row in read_input_rows(data_dir, "input_files")
    }


def read_input_molecules(data_dir):
    return [
        (file_name, record_no, *record)
        for file_name, (_, records) in sorted(uploads(data_dir).items())
        for record_no, record in enumerate(records, 1)
        if isinstance(record, tuple)
    ]


def input_file_report(data_dir):
    rows = []
    for file_name, (status, records) in uploads(data_dir).items():
        rejected_counts = records.count("overlong"), records.count("incomplete")
        rows.append(
            (file_name, status, len(records) - sum(rejected_counts), *rejected_counts)
        )
    return rows


def resolve_input_names(data_dir):
    def normalise_name(text):
        return None if text is None else text.strip(" ").encode().lower()

    entries = [
        row
        for row in read_input_rows(data_dir, "molecule_dictionary")
        if row["molecule_id"] is not None
    ]
    rows = []
    for name in {row[2] for row in read_input_molecules(data_dir)}:
        matched_ids = {
            entry["molecule_id"]
            for entry in entries
            if normalise_name(entry["pref_name"]) == normalise_name(name)
        }
        if any(entry["molecule_id"] == name for entry in entries):
            rows.append((name, "id", 1, name))
        elif len(matched_ids) == 1:
            rows.append((name, "name", 1, *matched_ids))
        else:
            rows.append(
                (
                    name,
                    "ambiguous" if matched_ids else "unknown",
                    len(matched_ids),
                    None,
                )
            )
    return rows


def _compute_token_fingerprints(data_dir, **structures):
    rows = to_tuples(
        run_sql(data_dir, fingerprinting_sql.TOKEN_FINGERPRINTS, **structures)
    )
    return {molecule_id: int(bit_string, 2) for molecule_id, bit_string, _ in rows}


def _read_valid_inputs(data_dir):
    records = read_input_molecules(data_dir)
    smiles = pa.array({record[3] for record in records}, pa.string())
    fingerprints = _compute_token_fingerprints(
        data_dir,
        compound_structures=pa.table(
            {"molecule_id": smiles, "canonical_smiles": smiles}
        ),
    )
    return [
        (*record[:3], fingerprints[record[3]])
        for record in records
        if record[3] in fingerprints
    ]


def _read_inputs_by_name(data_dir):
    return {name: bits for _, _, name, bits in _read_valid_inputs(data_dir)}


def score_input_files(data_dir):
    library = _compute_token_fingerprints(data_dir)
    inputs = _read_inputs_by_name(data_dir)
    return [
        (name, *entry, rank)
        for name in inputs
        for rank, entry in enumerate(rank_targets(inputs[name], library), 1)
    ]


def top_ten_for_input_files(data_dir, **structures):
    library = _compute_token_fingerprints(data_dir, **structures)
    return [
        (name, *entry)
        for name, bits in _read_inputs_by_name(data_dir).items()
        for entry in top_ten(bits, library)
    ]


def _build_morgan_library(data_dir):
    structures = read_input_rows(data_dir, "compound_structures")
    return {
        row["molecule_id"]: bits
        for row in structures
        if (bits := morgan_bits(row["canonical_smiles"]))
    }


def morgan_fingerprint_library(data_dir):
    return [
        (molecule_id, f"{bits:02048b}"[::-1], bits.bit_count())
        for molecule_id, bits in _build_morgan_library(data_dir).items()
    ]


def morgan_score_input_files(data_dir):
    sources = {
        name: bits
        for _, _, name, smiles in read_input_molecules(data_dir)
        if (bits := morgan_bits(smiles))
    }
    library = _build_morgan_library(data_dir)
    return [
        (name, *hit, rank)
        for name in sources
        for rank, hit in enumerate(rank_targets(sources[name], library), 1)
    ]


def fingerprint_method_agreement(data_dir):
    libraries = {
        "toolkit": stored_library(data_dir),
        "token": _compute_token_fingerprints(data_dir),
        "morgan": _build_morgan_library(data_dir),
    }
    common_ids = set.intersection(*map(set, libraries.values()))
    rows = []
    for source in common_ids & {
        row["source_id"] for row in read_input_rows(data_dir, "probes")
    }:
        targets_by_method = {
            method: [
                hit[0]
                for hit in top_ten(
                    library[source],
                    {target: library[target] for target in common_ids - {source}},
                )
            ]
            for method, library in libraries.items()
        }
        toolkit_targets = targets_by_method.pop("toolkit")
        for method, targets in targets_by_method.items():
            top_hit_rank = (
                targets.index(toolkit_targets[0]) + 1
                if toolkit_targets and toolkit_targets[0] in targets
                else None
            )
            rows.append(
                (
                    source,
                    method,
                    len(toolkit_targets),
                    len(set(toolkit_targets) & set(targets)),
                    top_hit_rank,
                )
            )
    return rows


def top_ten_of_written_score_files(data_dir):
    n_targets = Counter(row[0] for row in score_input_files(data_dir))
    return [(*row, n_targets[row[0]]) for row in top_ten_for_input_files(data_dir)]


def stream_input_searches(data_dir):
    library = _compute_token_fingerprints(data_dir)
    return [
        (*key, *entry)
        for *key, bits in _read_valid_inputs(data_dir)
        for entry in top_ten(bits, library)
    ]


def pages_to_mart(data_dir):
    load_seq = "row_number() OVER (ORDER BY page_offset, record_no)"
    raw = run_sql(
        data_dir,
        f"SELECT *, {load_seq} AS load_seq FROM ({ingest_sql.MOLECULE_RECORDS})",
    )
    queries = {
        "molecule_dictionary": dictionary_sql.CLEAN_DICTIONARY,
        "compound_structures": extraction_sql.UPSERTED_STRUCTURES,
        "compound_properties": extraction_sql.UPSERTED_PROPERTIES,
    }
    empty_tables = {name: run_sql(data_dir, f"FROM {name} LIMIT 0") for name in queries}
    tables = {
        name: run_sql(data_dir, sql, molecule_raw=raw, **empty_tables)
        for name, sql in queries.items()
    }
    top_matches = top_ten_for_input_files(
        data_dir, compound_structures=tables["compound_structures"]
    )
    if not top_matches:
        return []
    columns = ["source_id", "target_id", "tanimoto_similarity", "rank", TIE_FLAG]
    tables["molecule_similarities"] = pa.table(dict(zip(columns, zip(*top_matches))))
    n_facts = Counter(
        run_sql(data_dir, mart_sql.FACTS_WITHOUT_KEYS, **tables)[
            "source_id"
        ].to_pylist()
    )
    means = dict(to_tuples(run_sql(data_dir, mart_sql.MEAN_SIMILARITIES, **tables)))
    differences = dict(
        to_tuples(run_sql(data_dir, mart_sql.LIPOPHILICITY_DIFFERENCES, **tables))
    )
    n_matches = Counter(row[0] for row in top_matches)
    return [
        (name, n, n_facts[name], means[name], differences.get(name))
        for name, n in n_matches.items()
    ]


def _compute_circular_fingerprint(molfile):
    def md5(text):
        return hashlib.md5(text.encode()).hexdigest()

    def parse_int_field(line, start):
        return int(re.fullmatch("[0-9]+", line[start : start + 3].strip())[0])

    try:
        lines = re.split("\r?\n", molfile)
        n_atoms = parse_int_field(lines[3], 0)
        n_bonds = parse_int_field(lines[3], 3)
        symbols = {
            atom: lines[3 + atom][31:34].strip() for atom in range(1, n_atoms + 1)
        }
        adjacency = {atom: [] for atom in symbols}
        for bond in range(n_bonds):
            atom_a, atom_b, bond_type = (
                parse_int_field(lines[4 + n_atoms + bond], start) for start in (0, 3, 6)
            )
            adjacency[atom_a].append((bond_type, atom_b))
            adjacency[atom_b].append((bond_type, atom_a))
    except (TypeError, LookupError):
        return set()
    layers = [
        {
            atom: md5(f"{symbol}:{len(adjacency[atom])}")
            for atom, symbol in symbols.items()
        }
    ]
    for _ in range(2):
        prev_layer = layers[-1]
        layers.append(
            {
                a: md5(
                    ",".join(
                        [
                            prev_layer[a],
                            *sorted(
                                f"{bond_type}:{prev_layer[b]}"
                                for bond_type, b in adjacency[a]
                            ),
                        ]
                    )
                )
                for a in prev_layer
            }
        )
    return {
        int(label[:8], 16) % 2048
        for layer in layers
        for label in layer.values()
        if all(symbols.values())
    }


def molfile_circular_fingerprints(data_dir):
    fingerprints = {
        row["molecule_id"]: _compute_circular_fingerprint(row["molfile"])
        for row in read_input_rows(data_dir, "compound_structures")
    }
    return [
        (molecule_id, to_bit_string(bits), len(bits))
        for molecule_id, bits in fingerprints.items()
        if bits
    ]


def _read_similarity_pairs(data_dir):
    rows = read_input_rows(data_dir, "molecule_similarities")
    return [
        (row["source_id"], row["target_id"], row["tanimoto_similarity"]) for row in rows
    ]


def _read_similarity_edges(data_dir, min_score):
    return [
        (a, b, s)
        for a, b, s in _read_similarity_pairs(data_dir)
        if None not in (a, b, s) and a != b and min_score <= s <= 1
    ]


def find_connected_components(nodes, edges):
    """Map each node to the minimum node id and the size of its connected component."""
    components = {node: {node} for node in nodes}
    for a, b, *_ in edges:
        smaller, larger = sorted([components[a], components[b]], key=len)
        if smaller is not larger:
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return {
        node: (min(component), len(component)) for node, component in components.items()
    }


def similarity_components(data_dir):
    nodes = {node for pair in _read_similarity_pairs(data_dir) for node in pair[:2]} - {
        None
    }
    return [
        (node, *cluster)
        for node, cluster in find_connected_components(
            nodes, _read_similarity_edges(data_dir, 0.7)
        ).items()
    ]


def shared_neighbour_clusters(data_dir):
    neighbours = defaultdict(set)
    for source, target, _ in _read_similarity_pairs(data_dir):
        if source is not None:
            neighbours[source] |= {target} - {None, source}
    edges = [
        (a, b)
        for a in neighbours
        for b in neighbours[a]
        if a in neighbours.get(b, ()) and len(neighbours[a] & neighbours[b]) >= 4
    ]
    degrees = Counter(a for a, _ in edges)
    return [
        (node, degrees[node], *cluster)
        for node, cluster in find_connected_components(neighbours, edges).items()
    ]


def butina_clusters(data_dir):
    library = stored_library(data_dir)
    neighbours = {
        a: [
            b
            for b in library
            if a != b and (tanimoto(library[a], library[b]) or 0) >= 0.7
        ]
        for a in library
    }
    centres = {}
    for molecule in sorted(
        library, key=lambda molecule: (-len(neighbours[molecule]), molecule)
    ):
        if molecule not in centres:
            centres |= {
                member: molecule
                for member in [molecule, *neighbours[molecule]]
                if member not in centres
            }
    sizes = Counter(centres.values())
    return [
        (molecule, len(neighbours[molecule]), centre, sizes[centre])
        for molecule, centre in centres.items()
    ]


def neighbourhood_hops(data_dir):
    visited = {
        row["source_id"]: (0, row["source_id"])
        for row in read_input_rows(data_dir, "probes")
    }
    visited.pop(None, None)
    edges = _read_similarity_edges(data_dir, 0.5)
    changed = True
    while changed:
        changed = False
        for a, b, _ in edges:
            if a in visited and (
                b not in visited or (visited[a][0] + 1, visited[a][1]) < visited[b]
            ):
                visited[b], changed = (visited[a][0] + 1, visited[a][1]), True
    return [(node, *hops_and_probe) for node, hops_and_probe in visited.items()]


def similarity_centrality(data_dir):
    weights = {
        (a, b): score
        for a, b, score in sorted(_read_similarity_edges(data_dir, 0))
        if score > 0
    }
    nodes = {node for edge in weights for node in edge}
    out_weights = Counter()
    for (a, _), weight in weights.items():
        out_weights[a] += weight
    pagerank = {node: 1 / len(nodes) for node in nodes}
    for _ in range(20):
        contributions = Counter()
        for (a, b), weight in weights.items():
            contributions[b] += pagerank[a] * weight / out_weights[a]
        dangling_mass = sum(
            value for node, value in pagerank.items() if node not in out_weights
        )
        pagerank = {
            node: 0.15 / len(nodes)
            + 0.85 * (contributions[node] + dangling_mass / len(nodes))
            for node in nodes
        }
    return list(pagerank.items())


def diverse_subset(data_dir, n_picks=50):
    library = stored_library(data_dir)
    max_similarity, picks = {
        molecule: 0.0 for molecule, bits in library.items() if bits
    }, []
    while max_similarity and len(picks) < n_picks:
        score, pick = min(
            (score, molecule) for molecule, score in max_similarity.items()
        )
        picks.append((len(picks) + 1, pick, score if picks else None))
        max_similarity = {
            m: max(s, tanimoto(library[m], library[pick]))
            for m, s in max_similarity.items()
            if m != pick
        }
    return picks
