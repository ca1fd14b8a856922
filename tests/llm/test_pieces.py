"""Tests for SentencePiece encoding and decoding, using the sentencepiece library as a reference."""

import os
import random
import re
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from tallyworks.llm.piece_model import PieceModel
from tallyworks.llm.pieces import DEFAULT_MODEL_NAME, decode_pieces, encode_pieces
from tallyworks.sources.tables import create_small_dataframe
from tests.llm.corpus import create_docs_df, make_edge_case_docs, generate_text, records


@pytest.fixture(scope="module")
def model_file() -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_NAME).read_bytes()


@pytest.fixture(scope="module")
def model(model_file):
    return PieceModel(model_file)


@pytest.fixture(scope="module")
def library(model_file):
    return SentencePieceProcessor(model_proto=model_file)


@settings(deadline=None, database=None, derandomize=True, max_examples=200)
@given(
    texts=st.lists(
        st.text(max_size=30) | st.text(" ▁at-=\né", max_size=150), max_size=6
    )
)
def test_encode_matches_reference_for_arbitrary_text(model, library, texts):
    ids = model.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [library.encode(text) for text in texts]


def test_document_round_trip_matches_reference(spark, library):
    texts = [" " * n + "x" + " " * n for n in range(70)]
    texts += [
        "<s> <unk> </s> <0x41>",
        "a▁b",
        generate_text(1, 500).replace(" ", ""),
        "\U000e0041ꙮ",
    ]
    docs = [*enumerate(texts), *make_edge_case_docs()]
    result = records(encode_pieces(create_docs_df(spark, docs), verify=False))
    assert len(result) == len(docs)
    for row in result:
        assert row["ids"] == library.encode(row["text"] or "")
        assert row["decoded"] == (row["text"] or "").replace("▁", " ")


def test_decode_matches_reference_for_random_ids(spark, library):
    rng = random.Random(3)
    id_pool = [
        *range(300),
        *[0, 1, 2, *library.piece_to_id(["▁", "<0x20>", "<0xE2>"])] * 30,
    ]
    rows = [(rng.choices(id_pool, k=rng.randint(1, 8)),) for _ in range(2000)]
    ids_df = create_small_dataframe(
        spark, [*rows, (None,), ([],), ([None, 300],)], "ids array<int>"
    )
    for row in records(decode_pieces(ids_df)):
        non_null_ids = [
            token_id for token_id in row["ids"] or [] if token_id is not None
        ]
        assert row["decoded"] == (library.decode(non_null_ids) if non_null_ids else "")


# Synthetic model variants. An appended protobuf field overrides its earlier value.
USER_PIECES = ["<turn>", "<turn>>", "\n\n", "▁a▁t", "ﬁx", "t-", "=" * 60]


def with_user_pieces(model_proto: bytes) -> bytes:
    pieces = [
        b"\x0a%c%b\x18\x04" % (len(piece), piece)
        for piece in map(str.encode, USER_PIECES)
    ]
    return model_proto + b"".join(b"\x0a%c%b" % (len(piece), piece) for piece in pieces)


def without_bytes(model_proto: bytes) -> bytes:
    byte_piece_pattern = rb"(?s)\x0a\x0f\x0a\x06<0x..>\x15....\x18\x06"
    return re.sub(byte_piece_pattern, b"", model_proto) + b"\x12\x03\x98\x02\x00"


def without_prefix(model_proto: bytes) -> bytes:
    return model_proto + b"\x1a\x02\x18\x00"


def squeezing_spaces(model_proto: bytes) -> bytes:
    return model_proto + b"\x1a\x02\x20\x01"


def with_unicode_rules(model_proto: bytes) -> bytes:
    normalizer = SentencePieceNormalizer(
        rule_name="nmt_nfkc", add_dummy_prefix=True, escape_whitespaces=True
    )
    return model_proto + normalizer.serialized_model_proto()


def with_every_change(model_proto: bytes) -> bytes:
    return squeezing_spaces(
        with_unicode_rules(with_user_pieces(without_bytes(model_proto)))
    )


@pytest.mark.parametrize(
    "vary",
    [
        with_user_pieces,
        without_bytes,
        without_prefix,
        squeezing_spaces,
        with_unicode_rules,
        with_every_change,
    ],
)
def test_model_variants_match_reference(model_file, vary):
    variant_proto = vary(model_file)
    rng = random.Random(5)
    model = PieceModel(variant_proto)
    reference = SentencePieceProcessor(model_proto=variant_proto)
    fragments = [*USER_PIECES, *"  ▁at->\n\tﬁＡ①\U000e0041ꙮ\u200b", "e\u0301", "the"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 9))) for _ in range(3000)]
    assert model.encode(pa.array(texts)).to_pylist() == reference.encode(texts)
    assert model.encode(pa.array([""])).to_pylist() == [[]]

    id_pool = [
        *range(300),
        *[0, 1, *reference.piece_to_id(["▁", "▁", "▁▁", *USER_PIECES])] * 30,
    ]
    rows = [rng.choices(id_pool, k=rng.randint(1, 6)) for _ in range(3000)]
    assert model.decode(pa.array(rows)).to_pylist() == reference.decode(rows)


def test_model_with_normalization_rules_runs_on_executors(spark, model_file, tmp_path):
    path = tmp_path / "varied.model"
    path.write_bytes(with_every_change(model_file))
    encoded_df = encode_pieces(
        create_docs_df(spark, [(-5, "  Ａ   ﬁne<turn> "), *make_edge_case_docs()]),
        str(path),
    )
    assert {row["doc_id"]: row["decoded"] for row in records(encoded_df)}[
        -5
    ] == "A fine<turn>"


def test_mismatch_with_reference_fails_job(spark, model_file):
    # Corrupt the model by changing the spelling of one piece.
    corrupted_model = PieceModel(model_file.replace("▁the".encode(), "▁thq".encode()))
    with mock.patch("tallyworks.llm.pieces.PieceModel", return_value=corrupted_model):
        encoded_df = encode_pieces(create_docs_df(spark, [(1, "in the end")]))
    with pytest.raises(Exception, match="ids differ"):
        encoded_df.collect()


def test_rejects_non_bpe_model(model_file):
    unigram_type_override = bytes([0x12, 2, 0x18, 1])
    with pytest.raises(ValueError, match="BPE"):
        PieceModel(model_file + unigram_type_override)
