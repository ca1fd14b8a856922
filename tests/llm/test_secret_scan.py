"""Tests for regex- and randomness-based secret detection. All keys and passwords are fake."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from tallyworks.llm.arrays import binary_buffers
from tallyworks.llm.randomness import ENCODINGS, infer_encodings, randomness_p_values
from tallyworks.llm.secret_scan import (
    CUTOFFS,
    PATTERNS,
    randomness_cutoffs,
    scan_secrets,
)
from tests.llm.corpus import create_docs_df, make_edge_case_docs, records

NAME_PARTS = "Get Set User Name Id Url Http Api Max Db Key Row Job Map Xml Io V2 64 Fix Box".split()


def keys(encoding, length, count):
    rng = random.Random(length)
    return ["".join(rng.choices(ENCODINGS[encoding], k=length)) for _ in range(count)]


def extract_secrets(row):
    return [(s["kind"], row["text"][s["start"] : s["end"]]) for s in row["secrets"]]


def test_patterns_match_leftmost_and_drop_short_matches(spark):
    cases = {
        'é😀 API_KEY\' = "aaaaaaaaaaaa"': [("assign", "API_KEY' = \"aaaaaaaaaaaa")],
        "token=aaaaaaaaaaa": [],
        "token=secret: zzzzzzzzzzzzzzzz": [],
        "toKen=zzzzzzzzzzzz ſecret=zzzzzzzzzzzz": [],
        "AKIAZZZZZZZZZZZZZZ AKIAZZZZZZZZZZZZZ": [("access", "AKIAZZZZZZZZZZZZZZ")],
        "passwd:"
        + "0" * 16
        + "g"
        + "0"
        * 15: [
            ("assign", "passwd:" + "0" * 16 + "g" + "0" * 15),
            ("hex", "0" * 16),
        ],
    }
    result = records(
        scan_secrets(create_docs_df(spark, [*enumerate(cases), *make_edge_case_docs()]))
    )
    cases["a" * 700] = [("hex", "a" * 700)]
    assert all(extract_secrets(row) == cases.get(row["text"], []) for row in result)


def test_detects_and_redacts_random_tokens_but_not_words_or_identifiers(spark):
    (base64_key,), (base32_key,) = keys("base64", 44, 1), keys("base32", 32, 1)
    benign_text = "getElementsByTagName /usr/local/lib/python3 state-of-the-art-model 12345678901234"
    text = f"Grüße {base64_key}, {benign_text} und {base32_key}; password={base64_key}"
    (row,) = records(scan_secrets(create_docs_df(spark, [(1, text)])))
    assert extract_secrets(row) == [
        ("base64", base64_key),
        ("base32", base32_key),
        ("assign", f"password={base64_key}"),
    ]
    assert row["clean_text"] == f"Grüße [SECRET], {benign_text} und [SECRET]; [SECRET]"


@pytest.mark.parametrize("encoding", ["base16", "base32", "base62"])
@pytest.mark.parametrize("length", [20, 64, 400])
def test_random_token_p_values_are_approximately_uniform(encoding, length):
    token_buffers = binary_buffers(pa.array(keys(encoding, length, 3000)))
    p_values = randomness_p_values(
        *token_buffers, np.full(3000, list(ENCODINGS).index(encoding))
    )
    assert 0.05 < (p_values < 0.1).mean() < 0.14
    assert (p_values < 0.01).mean() < 0.02


@pytest.mark.parametrize(
    "token", ["0123456789abcdef" * 2, "0f1e2d3c4b5a6978" * 2, "a1a11aa1" * 4]
)
def test_sorted_alternating_and_skewed_tokens_are_not_random(token):
    data, offsets = binary_buffers(pa.array([token]))
    assert (
        randomness_p_values(data, offsets, infer_encodings(data, offsets)) < CUTOFFS[2]
    )


def test_identifier_heavy_length_bucket_gets_strict_cutoff_without_affecting_long_keys(
    spark,
):
    rng = random.Random(4)
    identifiers = ["".join(rng.choices(NAME_PARTS, k=12))[:18] for _ in range(3000)]
    long_keys = keys("base62", 40, 300)
    docs_df = create_docs_df(
        spark, list(enumerate([" ".join(identifiers), " ".join(long_keys)]))
    )
    cutoffs = randomness_cutoffs(docs_df, 0.05)[list(ENCODINGS).index("base62")]
    assert cutoffs[0] >= 0.03 and cutoffs[3] == CUTOFFS[0]
    (row,) = records(scan_secrets(docs_df).filter("doc_id = 1"))
    assert [token for _, token in extract_secrets(row)] == long_keys


def test_pattern_detections_match_python_regex_on_random_input(spark):
    rng = random.Random(5)
    fragments = [
        "Token",
        "api_key",
        "=",
        " : ",
        "'",
        "AKIA",
        "Q7ZX2M4",
        "09af3c1e",
        "é",
        " ",
        ".",
    ]
    docs = [(n, "".join(rng.choices(fragments, k=200))) for n in range(100)]
    for row in records(scan_secrets(create_docs_df(spark, docs))):
        for kind, (pattern, min_length) in {
            **PATTERNS,
            "hex": ("([0-9a-f]+)", 16),
        }.items():
            matches = re.finditer(pattern, row["text"], re.ASCII)
            expected = [
                match.span()
                for match in matches
                if len(match.groups()[-1]) >= min_length
            ]
            assert [
                (s["start"], s["end"]) for s in row["secrets"] if s["kind"] == kind
            ] == expected
