"""Tests for column expressions on handwritten inputs. The malformed JSON and molfiles are synthetic."""

import hashlib
import math
import random

import pytest
from pyspark.sql import functions as F

from molkin.frames import create_local_df
from molkin.functions import bits, json_text
from molkin.functions.evaluation import evaluate_once
from molkin.functions.molfile import bond_graph, circular_fingerprint
from molkin.functions.morgan import morgan_fingerprint, smiles_graph
from molkin.functions.numbers import try_cast_text, rounded_mean
from molkin.functions.smiles import smiles_fault, smiles_fingerprint, tokens
from tests.helpers import to_bit_string
from tests.odd_tables import VALID_SMILES, molfile
from tests.plain_morgan import morgan_bits


def evaluate(spark, values, *transforms):
    """Apply the transforms in sequence to a string column and return the results in input order."""
    df = create_local_df(spark, list(enumerate(values)), "place int, value string")
    for transform in transforms:
        df = df.withColumn("value", evaluate_once(transform(F.col("value"))))
    return [value for _, value in sorted(df.collect())]


def assert_maps(spark, cases, *transforms):
    assert dict(zip(cases, evaluate(spark, cases, *transforms))) == cases


def test_bit_string_packing_round_trips(spark):
    rng = random.Random(0)
    bit_strings = [
        to_bit_string(on_bits)
        for on_bits in (
            [],
            range(2048),
            [0],
            [63],
            [64],
            [2047],
            rng.sample(range(2048), 300),
        )
    ]
    assert (
        evaluate(spark, bit_strings, bits.text_to_words, bits.words_to_text)
        == bit_strings
    )
    assert evaluate(spark, bit_strings, bits.text_to_words, bits.count_bits) == [
        s.count("1") for s in bit_strings
    ]


def test_n_bits_must_be_multiple_of_64():
    with pytest.raises(ValueError, match="multiple of 64"):
        bits.validate_n_bits(100)


def test_tanimoto_is_symmetric_and_null_for_two_empty_fingerprints(spark):
    cases = [
        ([-1] * 5, [-1] * 5),
        ([0b0111], [0b1110]),
        ([0], [1]),
        ([0], [0]),
        (None, [1]),
    ]
    df = create_local_df(spark, cases, "a array<bigint>, b array<bigint>")
    a = F.col("a")
    b = F.col("b")
    score_cols = (
        bits.tanimoto(bits.count_common_bits(*pair), *map(bits.count_bits, pair))
        for pair in [(a, b), (b, a)]
    )
    scores = df.select(*score_cols).collect()
    assert scores == [(score, score) for score in (1.0, 0.5, 0.0, None, None)]


def test_is_well_formed_accepts_only_a_single_strict_json_value(spark):
    valid = [
        "1",
        " null ",
        '"x"',
        "[]",
        '{"a": [1, {"b": null}]}\n',
        '{"a": 1, "a": 2}',
    ]
    invalid = [
        None,
        "",
        " ",
        "NaN",
        '{"a": NaN}',
        "{'a': 1}",
        '{"a": 01}',
        '{"a": 1,}',
        "1 2",
        "1,2",
        "1]",
        "[1",
        '"\t"',
    ]
    assert_maps(
        spark,
        dict.fromkeys(valid, True) | dict.fromkeys(invalid, False),
        json_text.is_well_formed,
    )


def test_get_string_member_returns_only_string_values(spark):
    cases = {
        '{"k": "v"}': "v",
        '{"k": "\\u00e9"}': "é",
        '{"k": "1", "k": "2"}': "2",
        '{"k": ""}': "",
    }
    cases |= dict.fromkeys(
        [
            '{"k": 1}',
            '{"k": null}',
            '{"K": "v"}',
            '{"k": ["v"]}',
            '[{"k": "v"}]',
            '{"k": "v"}}',
        ]
    )
    assert_maps(spark, cases, lambda text: json_text.get_string_member(text, "k"))


def test_protect_literals_round_trips_and_preserves_json_validity(spark):
    texts = [
        '[2.50, -0, 1E+3, 7, "{", ": 1.5, ", "\\"[1.5]", "\\\\", 0.10]',
        "{1.5: 2}",
        "[01.5]",
        "[1.5.5]",
        "[1.e3]",
    ]
    assert (
        evaluate(spark, texts, json_text.protect_literals, json_text.restore_literals)
        == texts
    )
    assert (
        evaluate(spark, texts, json_text.protect_literals, json_text.is_well_formed)
        == [True] + [False] * 4
    )


def test_numbers_are_parsed_strictly(spark):
    invalid = dict.fromkeys(
        [None, "", "x", "1,31", "NaN", "Infinity", "1e999", "1d", "0x10", "1\n", "true"]
    )
    assert_maps(
        spark,
        {"1.31": 1.31, " +2.5e1 ": 25.0, "-.5": -0.5} | invalid,
        lambda t: try_cast_text(t, "double"),
    )
    int_cases = {
        " 4 ": 4,
        "-2147483648": -(2**31),
        "2147483648": None,
        "3.0": None,
        "1e2": None,
    }
    assert_maps(spark, int_cases | invalid, lambda text: try_cast_text(text, "int"))


@pytest.mark.parametrize(
    "values, mean",
    [
        ([0.00005], 0.0001),
        ([-0.12345], -0.1235),
        ([0.12344999999], 0.1235),
        ([0.1234499], 0.1234),
    ]
    + [([1.0, math.nan, None, math.inf], 1.0), ([math.nan], None)],
)
def test_mean_rounds_half_away_from_zero(spark, values, mean):
    assert create_local_df(spark, list(zip(values)), "x double").agg(
        rounded_mean(F.col("x"))
    ).first() == (mean,)


def test_smiles_tokenization_and_validation(spark):
    assert evaluate(spark, ["ClC%12[nH]1Br"], tokens) == [
        ["Cl", "C", "%12", "[nH]", "1", "Br"]
    ]
    errors = {
        None: "missing",
        "": "missing",
        "C\n": "bad_character",
        "(X": "bad_character",
        "C[C": "bad_character",
    }
    errors |= {
        ")(": "parentheses",
        "C1(": "parentheses",
        "C1CC": "open_ring",
        "C%11C1C1": "open_ring",
    }
    assert_maps(
        spark, errors | dict.fromkeys([*VALID_SMILES, "C1CC1" * 20_000]), smiles_fault
    )


def test_larger_radius_only_adds_bits(spark):
    def get_on_bits(radius):
        return set(
            evaluate(
                spark,
                ["CC(N)C=O"],
                lambda s: smiles_fingerprint(s, radius),
                bits.words_to_positions,
            )[0]
        )

    assert len(get_on_bits(0)) == 6 and get_on_bits(0) < get_on_bits(1) < get_on_bits(2)


def test_circular_fingerprint_is_invariant_to_atom_order(spark):
    molfiles = [
        molfile(["C", "C", "O", "N"], [(1, 2, 1), (2, 3, 2), (2, 4, 1)]),
        molfile(["N", "O", "C", "C"], [(3, 4, 1), (1, 3, 1), (2, 3, 2)], "\r\n"),
        molfile(["C", "C", "O", "N"], [(1, 2, 1), (2, 3, 1), (2, 4, 2)]),
    ]
    amide, reordered, tautomer = evaluate(
        spark, molfiles, bond_graph, circular_fingerprint
    )
    assert amide == reordered != tautomer


def test_morgan_fingerprints_match_only_for_equivalent_smiles(spark):
    molecules = [
        ["CCO", " OCC\n", "C(O)C", "[CH3][CH2]O[H]", "C1.O2.C12", "[2H]OC[CH3:7]"],
        ["c1ccccc1", "C1=CC=CC=C1", "C=1C=CC=CC1", "c%10:c:c:c:c:c%10"],
        ["c1ccc2ccccc2c1", "C1=CC=C2C=CC=CC2=C1", "C1=CC2=C(C=C1)C=CC=C2"],
        ["c1ccc2[nH]ccc2c1", "C1=CC=C2NC=CC2=C1"],
        ["O=c1cccc[nH]1", "O=C1C=CC=CN1"],
        ["c1ccc2cccc2cc1", "C1=CC=C2C=CC=C2C=C1"],
        ["c1ccccc1c1ccsc1", "c1ccccc1-c1ccsc1", "C1=CC=CC=C1C1=CSC=C1"],
        ["c1ccc2occc2c1", "c1ccc2OC=Cc2c1"],
        ["C[n+]1ccccc1.[Cl-]", "[Cl-1].C[N+]1=CC=CC=C1"],
        ["N[C@H](C)/C=C/F", "N[C@@H](C)/C=C\\F", "NC(C)C=CF"],
        ["[Ca++]", "[Ca+2]"],
        *(
            [smiles]
            for smiles in (
                "C1=CCC=CC1",
                "C1CCCCC1",
                "COC",
                "[13CH3]CO",
                "[H][H]",
                "[H+]",
                "O=C1C=CC(=O)C=C1",
            )
        ),
    ]
    all_smiles = [smiles for variants in molecules for smiles in variants]
    fingerprints = dict(
        zip(
            all_smiles,
            evaluate(spark, all_smiles, morgan_fingerprint, bits.words_to_text),
        )
    )
    assert all(
        fingerprints[smiles] == fingerprints[variants[0]]
        for variants in molecules
        for smiles in variants
    )
    assert len(set(fingerprints.values()) - {None}) == len(molecules)
    assert fingerprints["c1ccccc1"].count("1") == 3
    assert (
        fingerprints["c1ccccc1"][
            int(hashlib.md5(b"C:2:1:0:0:1").hexdigest()[:8], 16) % 2048
        ]
        == "1"
    )


def test_udf_only_builds_graph_and_spark_hashes_labels(spark):
    (atoms,) = evaluate(spark, ["[H]C(=O)[18O-]"], smiles_graph)
    assert atoms == [
        ("C", 1, 0, "0", False, [(1, 0, 2), (2, 1, 1)]),
        ("O", 0, 0, "0", False, [(0, 0, 2)]),
        ("O", 0, -1, "18", False, [(0, 1, 1)]),
    ]
    fingerprints_df = spark.range(3).select(
        morgan_fingerprint(F.col("id").cast("string")).alias("words")
    )
    plan = fingerprints_df._jdf.queryExecution().executedPlan().toString()
    assert (
        "md5(" in plan and plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
    )


def test_morgan_bits_are_packed_without_per_word_filter(spark):
    all_smiles = ["C", "CC(=O)Oc1ccccc1C(=O)O", "CN1CCN(CC1)c1ccc2[nH]ccc2c1.[Cl-]"]
    expected = [f"{morgan_bits(smiles):02048b}"[::-1] for smiles in all_smiles]
    assert (
        evaluate(spark, all_smiles, morgan_fingerprint, bits.words_to_text) == expected
    )
    fingerprints_df = spark.range(3).select(
        morgan_fingerprint(F.col("id").cast("string")).alias("words")
    )
    assert (
        fingerprints_df._jdf.queryExecution().executedPlan().toString().count("filter(")
        == 1
    )


def test_morgan_fingerprint_is_null_for_invalid_smiles(spark):
    invalid = [
        None,
        "",
        " ",
        "C C",
        *"C( C) C() (C) C((C)) C1 C11 C1C1 C=1CC#1 C= =C C..C C. [Xx] [C [] X C%1".split(),
    ]
    assert_maps(spark, dict.fromkeys(invalid), morgan_fingerprint)
