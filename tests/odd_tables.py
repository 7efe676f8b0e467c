"""Small input tables covering edge cases: hot keys, duplicates, ties, long chains, nulls and malformed text.

All of this is synthetic test data, including the corrupted JSON, files and molfiles.
"""

import io
import json
import math
import random

import pyarrow as pa
import pyarrow.parquet as pq

from molkin.schemas import PROPERTY_COLUMNS
from tests.helpers import at, to_bit_string, response

# The last two IDs sort differently by UTF-8 bytes than by UTF-16 code units.
IDS = [f"M{number}" for number in range(150)] + [
    "m1",
    " M1",
    "",
    "é/1",
    chr(0xFF21),
    chr(0x1F9EA),
]
HOT_KEY = "M7"

VALID_SMILES = [
    "C",
    "CCO",
    "CCN",
    "CCCl",
    "c1ccccc1",
    "Cc1ccccc1Br",
    "C%10CC%10",
    "[Na+].[Cl-]",
    "[(1]C",
    "F/C=C\\F",
]
VALID_SMILES += ["C(" * depth + "O" + ")" * depth for depth in (1, 2, 3, 700)]
INVALID_SMILES = [
    None,
    "",
    " CC",
    "CC\n",
    "CX",
    "C[C",
    "C%1C",
    "C(C",
    "C)(C",
    "C1CC",
    "C%11CC1C1",
    "C1C(C",
]

UNUSABLE_JSON = [
    None,
    "",
    " ",
    "null",
    " null ",
    "{}",
    "{ }",
    "[1]",
    '[{"alogp":1}]',
    '"text"',
    "3",
    "not json",
]
UNUSABLE_JSON += [
    '{"a":',
    '{"a":1} x',
    '{"a":1}{"b":2}',
    '{"a":1},{"b":2}',
    '{"a":1}]',
    "{'a':1}",
    '{"a":"x\ny"}',
]
NUMBERS = [
    "1.31",
    2,
    2.5,
    3.0,
    "3",
    " 4 ",
    "+5",
    "-.5",
    "6.",
    "1e2",
    "007",
    None,
    "",
    "x",
    "1,31",
    "NaN",
    "Infinity",
]
NUMBERS += [
    "1e999",
    "1d",
    "0x10",
    "\t1",
    "1\n",
    "٣",
    True,
    [1],
    {"a": 1},
    2**31 - 1,
    2**31,
    -(2**31),
    str(2**70),
]
SCORES = [0.0, 0.25, 0.5, 0.5, 0.7, 0.7, 0.9, 1.0, None, math.nan, math.inf, -1.0, 70.0]


def make_edge_case_tables() -> dict[str, list]:
    rng = random.Random(1)
    fingerprints = _make_fingerprint_rows(rng)
    return {
        "api_pages": _pages(rng),
        "molecule_raw": _make_raw_rows(rng),
        "id_lookup": _make_lookup_rows(rng),
        "molecule_dictionary": _make_dictionary_rows(rng),
        "compound_structures": _make_structure_rows(rng),
        "compound_properties": _make_property_rows(rng),
        "fingerprints": fingerprints,
        "probes": _make_probe_rows(rng, fingerprints),
        "input_files": [
            (name, at(0), content) for name, (content, _, _) in UPLOADS.items()
        ],
        "score_rows": _make_score_rows(rng),
        "molecule_similarities": _make_similarity_rows(rng),
        "embeddings": list(
            enumerate(
                [
                    None,
                    [],
                    [0.0],
                    [1.5, -2.0, None, math.nan, math.inf, -math.inf, -0.0, 1e-40],
                ]
            )
        ),
    }


def _pick_skewed_id(rng):
    return HOT_KEY if rng.random() < 1 / 3 else rng.choice([*IDS, None, "unknown"])


def _make_molecule(rng, molecule_id):
    record = {
        "molecule_id": molecule_id,
        "pref_name": rng.choice(
            [None, "Aspirin", 'say "hi"', "{braces}", "[1]", "été"]
        ),
        "molecule_type": rng.choice(["Small molecule", "Protein", None]),
        "first_approval": rng.choice([1999, None]),
        "oral": rng.choice([True, False]),
        "molecule_hierarchy": rng.choice(
            [{"parent_id": "M2"}, {"parent_id": 2}, {}, None]
        ),
        "molecule_synonyms": [{"molecule_synonym": "{x", "weight": 0.5}],
        "molecule_structures": {
            "canonical_smiles": rng.choice(VALID_SMILES * 3 + INVALID_SMILES)
        },
        "molecule_properties": {
            "alogp": rng.choice(["1.5", "-2.25", 0.125, "x"]),
            "hba": 2,
        },
    }
    return {key: value for key, value in record.items() if rng.random() < 0.95}


def _pages(rng):
    def make_page(start):
        return [
            _make_molecule(rng, molecule_id)
            for molecule_id in [*IDS[start : start + 9], HOT_KEY]
        ]

    lookups = [
        {"entity_id": "M1", "status": "ACTIVE", "last_active": 34},
        {"entity_id": 5, "resource_url": [1]},
        {},
    ]
    invalid_bodies = [
        None,
        "",
        "<html>",
        '{"molecules": null}',
        '{"molecules": {}}',
        '{"molecules": "[]"}',
    ]
    invalid_bodies += ['{"other": []}']
    invalid_bodies += [
        '{"molecules": [{"a": 1}',
        '{"molecules": []} x',
        "{'molecules': []}",
        '[{"molecules": []}]',
    ]
    edge_case_elements = [
        None,
        3,
        "{}",
        [{"a": 1}],
        {},
        {"molecule_id": 7, "new field": None, "a.b": {}, "ORAL": ""},
    ]
    edge_case_elements += [{"`": 1, "[x]": 1, "fetch_id": 1}]
    response_specs = [
        *(
            dict(offset=offset, body=make_page(offset))
            for offset in (10, 20, 30, 60, 65)
        ),
        *(dict(offset=40, body=body, attempt=2) for body in invalid_bodies),
        dict(offset=20, body=make_page(100)),
        dict(offset=20, body=make_page(110), status=503),
        dict(offset=30, body=[]),
        dict(offset=90, body=edge_case_elements),
        dict(
            offset=100,
            body=json.dumps({"molecules": make_page(0)}, indent=1, ensure_ascii=False),
            status=399,
        ),
        dict(offset=105, body=[], status=400, limit=20),
        dict(offset=0, body=[], status=None),
        dict(offset=0, body=[], endpoint="id_lookup"),
        dict(offset=10, body=lookups, endpoint="id_lookup", limit=1000),
        dict(offset=20, body=None, endpoint="id_lookup"),
        dict(offset=0, body=[{"entity_id": "A1"}, "{}"], endpoint="assay"),
        dict(offset=10, body='{"assays": "[]"}', endpoint="assay"),
        dict(offset=20, body='{"assays": {"a": 1}}', endpoint="assay"),
    ]
    return [
        response(fetch_id, **fields)
        for fetch_id, fields in enumerate(response_specs, 1)
    ]


def _make_raw_rows(rng):
    def serialize_or_corrupt(value):
        return rng.choice(UNUSABLE_JSON) if rng.random() < 0.35 else json.dumps(value)

    def make_synonym():
        name = rng.choice(
            [
                "Common",
                "Common",
                " Common ",
                "common",
                "",
                " ",
                "\tx",
                "été",
                5,
                None,
                {"a": 1},
            ]
        )
        return rng.choice(
            [{"molecule_synonym": name, "syn_type": rng.choice(["B", "A", 1, None])}]
            * 5
            + [None, "x"]
        )

    rows = [
        {
            "load_seq": load_seq - 5,
            "loaded_at": at(load_seq),
            "molecule_id": _pick_skewed_id(rng),
            "pref_name": rng.choice([None, "", "Name"]),
            "molecule_type": rng.choice([None, "Enzyme"]),
            "molecule_hierarchy": serialize_or_corrupt(
                {"parent_id": rng.choice(["M1", "", 1, None, ["M1"]])}
            ),
            "molecule_synonyms": serialize_or_corrupt(
                [make_synonym() for _ in range(rng.randrange(5))]
            ),
            "molecule_structures": serialize_or_corrupt(
                {
                    "canonical_smiles": rng.choice(
                        [*VALID_SMILES, *INVALID_SMILES, 11]
                    ),
                    "molfile": rng.choice(NUMBERS),
                }
            ),
            "molecule_properties": serialize_or_corrupt(
                {
                    name: rng.choice(NUMBERS)
                    for name in rng.sample(list(PROPERTY_COLUMNS), 9)
                }
            ),
        }
        for load_seq in range(260)
    ]
    return rng.sample(rows, len(rows))


def _make_lookup_rows(rng):
    statuses = ["ACTIVE"] * 6 + ["OBS", "active", None]
    types = ["COMPOUND", "COMPOUND", "ASSAY", None]
    return [
        (_pick_skewed_id(rng), rng.choice(types), rng.choice(statuses))
        for _ in range(450)
    ]


def _make_dictionary_rows(rng):
    names = [None] * 8 + ["Shared", " shared "]
    types = ["Small molecule", "Small molecule", "Protein", None]
    rows = [
        (
            molecule_id,
            rng.choice(names),
            rng.choice(types),
            None,
            rng.choice([None, "M0", "M0", rng.choice(IDS)]),
        )
        for molecule_id in [
            *IDS[5:],
            *(_pick_skewed_id(rng) for _ in range(90)),
            None,
            None,
        ]
    ]
    return [
        *rows,
        ("M20", "  ASPIRIN"),
        ("M20", "aspirin"),
        ("M21", "ÉTÉ"),
        (None, "NA"),
        ("M22", "M9"),
    ]


def molfile(symbols, bonds, newline="\n"):
    lines = [
        "",
        "  test",
        "",
        f"{len(symbols):3}{len(bonds):3}  0  0  0  0  0  0  0  0999 V2000",
    ]
    lines += [f"{0:10.4f}{0:10.4f}{0:10.4f} {symbol:<3} 0  0" for symbol in symbols]
    lines += [
        f"{first_atom:>3}{second_atom:>3}{bond_type:>3}  0"
        for first_atom, second_atom, bond_type in bonds
    ]
    return newline.join([*lines, "M  END", ""])


def _make_structure_rows(rng):
    ethanol = molfile(["C", "C", "O"], [(1, 2, 1), (2, 3, 1)])
    molfiles = [
        ethanol,
        molfile(["O", "C", "C"], [(3, 2, 1), (1, 2, 1)], "\r\n"),
        molfile(["Na"], []),
        ethanol[:-11],
    ]
    molfiles += [
        molfile(["C"] * 120, [(n, n + 1, 1 + n % 2) for n in range(1, 120)]),
        None,
        "",
        ethanol[:130],
    ]
    molfiles += [
        molfile([], []),
        molfile(["C", ""], []),
        ethanol.replace("  3  2", " -3  2"),
        ethanol[:-12],
    ]
    molfiles += [
        molfile(["C", "N"], [bond])
        for bond in [(1, 3, 1), (0, 1, 1), (1, "x", 1), (1, 2, ""), (1, 2, "+1")]
    ]
    inchi_key = "A" * 14 + "-" + "B" * 10 + "-N"
    inchi_keys = [
        inchi_key,
        inchi_key,
        inchi_key.replace("B", "C"),
        inchi_key.lower(),
        inchi_key + "\n",
        " " + inchi_key,
        None,
    ]
    return [
        (
            molecule_id,
            rng.choice(VALID_SMILES * 2 + INVALID_SMILES + ["CCO"] * 20),
            molfiles[index % len(molfiles)],
            None,
            rng.choice(
                [
                    *inchi_keys,
                    inchi_key.replace(
                        "AA", chr(65 + index % 26) + chr(65 + index // 26)
                    ),
                ]
            ),
        )
        for index, molecule_id in enumerate(IDS[3:])
    ]


def _make_property_rows(rng):
    generators = {
        "double": lambda: rng.choice(
            [round(rng.gauss(2, 2), 2)] * 9 + [0.3, 2.3, None, math.nan, -math.inf]
        ),
        "int": lambda: rng.choice([0, 0, 0, 1, 2, 3, None]),
        "string": lambda: rng.choice(["NEUTRAL"] * 4 + ["ACID", "BASE", None]),
    }
    rows = [
        (molecule_id, *(generators[dtype]() for dtype in PROPERTY_COLUMNS.values()))
        for molecule_id in IDS[:140]
    ]
    return [
        *rows,
        ("M140",),
        {"molecule_id": "M141", "molecular_species": "RARE"},
        (IDS[-1], 1.0),
        (IDS[-2], 4.0),
    ]


def _make_fingerprint_rows(rng):
    def make_analogue(core):
        return rng.sample(core, len(core) - rng.randrange(8)) + rng.sample(
            range(2048), rng.randrange(8)
        )

    cores = [rng.sample(range(2048), size) for size in (40, 40, 60, 400)]
    bit_sets = [cores[0]] * 45 + [
        make_analogue(core) for core in cores for _ in range(13)
    ]
    bit_sets += [range(1000 + 2 * step, 1020 + 2 * step) for step in range(25)]
    bit_sets += [
        [],
        [],
        [],
        range(2048),
        range(2047),
        [63],
        [63],
        [2047],
        range(7),
        range(10),
        range(3),
        range(4),
    ]
    bit_sets += [
        rng.sample(range(2048), 50) for _ in range(len(IDS) - len(bit_sets) - 4)
    ]
    rows = [
        (molecule_id, to_bit_string(bits), 5, at(rng.choice([0, 280, 281, 1000])))
        for molecule_id, bits in zip(rng.sample(IDS, len(bit_sets)), bit_sets)
    ]
    valid = to_bit_string(cores[1])
    updates = [
        None,
        "",
        valid[1:],
        valid + "\n",
        valid[1:] + "\n",
        "2" + valid[1:],
        "é" + valid[2:],
        valid,
        to_bit_string([]),
    ]
    rows += [
        (rng.choice(IDS), bit_string, 6 + index, at(900))
        for index, bit_string in enumerate(updates * 2)
    ]
    rows += [
        (HOT_KEY, to_bit_string(make_analogue(cores[2])), chunk, at(10))
        for chunk in range(-40, 5)
    ]
    rows += [("never valid", None, 1, at(0)), *rng.sample(rows, 10)]
    return rng.sample(rows, len(rows))


def _make_probe_rows(rng, fingerprints):
    probes = [row[:2] for row in rng.sample(fingerprints, 25)]
    probes += [
        ("empty", to_bit_string([])),
        ("dense", to_bit_string(range(2048))),
        ("seven tenths", to_bit_string(range(10))),
    ]
    probes += [
        (None, to_bit_string([1])),
        ("twice", to_bit_string([1])),
        ("twice", to_bit_string(range(5))),
    ]
    probes += [("twice", "1"), ("no", None)]
    return [(index, *probe) for index, probe in enumerate(probes)]


def _make_score_rows(rng):
    def sample_score():
        return rng.choice([*SCORES, *[round(rng.random(), 2)] * 10])

    rows = [
        (
            rng.choice([HOT_KEY] * 4 + IDS[:8]),
            _pick_skewed_id(rng),
            sample_score(),
            rng.choice([1, 2, 4]),
            at(0),
        )
        for _ in range(900)
    ]
    rows += [
        ("M30", "M1", 0.5, 1, at(0)),
        ("M30", None, 0.5, 2, at(0)),
        ("M31", "M31", 1.0, 1, at(0)),
    ]
    rows += [("M32", target, 0.1, 3, at(0)) for target in IDS[:10]] + [
        ("M33", target, 0.0, 3, at(0)) for target in IDS
    ]
    rows += [
        ("M35", "M1", 1 - n / 100, run, at(0)) for n in range(30) for run in (1, 2)
    ]
    rows += [("M35", target, 0.2, 2, at(0)) for target in IDS[:15]] + [
        ("M36", "M1", 0.9, 1, at(0))
    ] * 40
    rows += [
        ("M34", "M1", 0.5, 1, at(0)),
        ("M34", "M1", 2.0, 2, at(0)),
        ("M34", "M2", 0.5, 3, at(0)),
    ]
    return rng.sample(rows, len(rows))


def _make_similarity_rows(rng):
    pairs = [
        (
            _pick_skewed_id(rng),
            rng.choice(IDS[:60]),
            rng.choice([0.1, 0.3, None, math.nan, 70.0]),
        )
        for _ in range(200)
    ]
    pairs += [
        (HOT_KEY, target, rng.choice(SCORES))
        for target in [*IDS[:90], *IDS[150:], None]
    ]
    pairs += [(source, HOT_KEY, rng.choice(SCORES)) for source in IDS[:60]]
    pairs += [
        (a, b, 0.8)
        for start in (20, 25, 50)
        for a in IDS[start : start + 7]
        for b in IDS[start : start + 6]
    ]
    pairs += [(a, b, 0.7) for a, b in zip(["twice", *IDS[100:135]], IDS[100:136])]
    pairs += [
        ("half", "M1", 0.00005),
        ("minus half", "M1", -0.12345),
        (None, None, None),
        ("M9", "M9", 1.0),
    ]
    rows = [
        (*pair, rng.choice([True, False, None]), at(rng.randrange(99)))
        for pair in pairs
    ]
    return rng.sample(rows + rows[::9], len(rows + rows[::9]))


def _to_parquet_bytes(**columns):
    buffer = io.BytesIO()
    pq.write_table(
        pa.table({name.replace("_", " "): values for name, values in columns.items()}),
        buffer,
    )
    return buffer.getvalue()


_HEADER = b"Molecule Name,SMILES\n"

# File name -> (content, expected status, expected records). Each record is a (name, SMILES) pair or a rejection reason.
UPLOADS = {
    "a.csv": (
        _HEADER
        + b'M9,CCO\n\nNA,CCN\n"a, ""b""\nc",C\nshort\n,C\n""\nM10,C(\naspirin ,CCCl\nM9,CCCl',
        "ok",
        [
            ("M9", "CCO"),
            ("NA", "CCN"),
            ('a, "b"\nc', "C"),
            *["incomplete"] * 3,
            ("M10", "C("),
            ("aspirin ", "CCCl"),
        ]
        + [("M9", "CCCl")],
    ),
    "b/c.csv": (
        "SMILES,Plate,Molecule Name\r\nc1ccccc1,1,été\r\n\r\nCX,2,M9\r\nC,3,SHARED\r\nC,4,a/b\r\n".encode(
            "utf-8-sig"
        ),
        "ok",
        [("été", "c1ccccc1"), ("M9", "CX"), ("SHARED", "C"), ("a/b", "C")],
    ),
    "inner_quote.csv": (_HEADER + b'5" disc,C\n', "ok", [('5" disc', "C")]),
    "lone_quote.csv": (
        _HEADER + b'"M11,C\nM12,CCO\n',
        "quotes_off",
        [('"M11', "C"), ("M12", "CCO")],
    ),
    "long.csv": (
        _HEADER + b'x,C,extra\n"y,z",C\n"a_b",C\n',
        "quotes_off",
        ["overlong", "overlong", ('"a_b"', "C")],
    ),
    "quoted_header.csv": (
        b'"Molecule Name","SMILES"\nx,C,extra\n',
        "missing_columns",
        [],
    ),
    "d.parquet": (
        _to_parquet_bytes(
            SMILES=["CCO", None, "C", "CCN"], Molecule_Name=["M7", "x", "", "a_b"]
        ),
        "ok",
        [("M7", "CCO"), "incomplete", "incomplete", ("a_b", "CCN")],
    ),
    "header.csv": (_HEADER, "ok", []),
    "blank.csv": (b"\n\n", "missing_columns", []),
    "lower.csv": (b"molecule name,smiles\nx,C\n", "missing_columns", []),
    "other.parquet": (_to_parquet_bytes(SMILES=["C"]), "missing_columns", []),
    "latin.csv": (_HEADER + b"\xe9,C\n", "unreadable", []),
    "broken.parquet": (b"PAR1 cut off", "unreadable", []),
    "UPPER.CSV": (_HEADER + b"x,C\n", "unsupported", []),
    "nothing.txt": (b"", "empty", []),
}
