"""Test the rebuilt tokenizer for parity with SentencePiece. The small vocabularies are handwritten test data."""

import random
import struct
from importlib.resources import files

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from tests.comparing import assert_rows_equal, to_sorted_rows
from tests.llm.corpus import create_documents_df, make_edge_case_documents
from tripflow.llm import queries
from tripflow.llm.piece_encoding import (
    PieceCodec,
    decode_tokens,
    encode_texts,
    read_model_file,
)
from tripflow.llm.piece_model import (
    BPE,
    BYTE,
    CONTROL,
    NORMAL,
    UNIGRAM,
    UNKNOWN,
    USER_DEFINED,
    PieceModel,
)
from tripflow.llm.tables import read_table

FRAGMENTS = [
    " ",
    " ",
    " " * 17,
    "\n",
    "\t",
    "a",
    "b",
    "ab",
    "abc",
    "the",
    "ﬁ",
    "Ａ",
    "é",
    "\U0001f695",
    "梦",
]
FRAGMENTS += ["\x00", "7", "<s>", "<unk>", "<0x41>", "<sep>"]


def make_edge_case_texts(fragments: list[str] = FRAGMENTS) -> list[str]:
    rng = random.Random(4)
    return ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(1500)]


def encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + encode_varint(value >> 7)
    )


def encode_message(*fields: tuple) -> bytes:
    def encode_field(field_number: int, value) -> bytes:
        if isinstance(value, bytes):
            return (
                encode_varint(field_number << 3 | 2) + encode_varint(len(value)) + value
            )
        if isinstance(value, float):
            return encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
        return encode_varint(field_number << 3) + encode_varint(value)

    return b"".join(encode_field(*field) for field in fields)


def build_small_model(algorithm: int, byte_fallback: bool, normalises: bool) -> bytes:
    pieces = [
        ("<unk>", 0.0, UNKNOWN),
        ("<s>", 0.0, CONTROL),
        ("</s>", 0.0, CONTROL),
        ("<sep>", 0.0, USER_DEFINED),
    ]
    pieces += [(f"<0x{byte:02X}>", 0.0, BYTE) for byte in range(256 * byte_fallback)]
    vocab = "ab ▁a th abc bc ▁ab the fi ▁ a b c t h e f i A".split()
    pieces += [(text, -1.0 - rank**1.1 / 7, NORMAL) for rank, text in enumerate(vocab)]
    normalizer_rules = (
        (files("sentencepiece") / "package_data/nmt_nfkc.bin").read_bytes()
        if normalises
        else b""
    )
    return encode_message(
        *(
            (1, encode_message((1, text.encode()), (2, score), (3, piece_type)))
            for text, score, piece_type in pieces
        ),
        (2, encode_message((3, algorithm), (35, int(byte_fallback)))),
        (3, encode_message((2, normalizer_rules), (4, int(normalises)))),
    )


def assert_parity(model_file: bytes, texts: list[str]) -> None:
    codec = PieceCodec(model_file)
    reference = SentencePieceProcessor(model_proto=model_file)
    ids, mismatches = codec.encode(pa.array(texts, pa.string()))
    assert dict(zip(texts, ids.to_pylist())) == dict(
        zip(texts, reference.encode(texts))
    )
    assert not mismatches.any()
    assert codec.decode(ids).to_pylist() == [
        reference.decode(row) if row else "" for row in ids.to_pylist()
    ]


@pytest.fixture(scope="module")
def model_file(spark) -> bytes:
    return read_model_file(spark)


@pytest.mark.parametrize(
    "texts",
    [
        make_edge_case_texts([*FRAGMENTS, "▁"]),
        [" " * count for count in range(70)],
        [""],
    ],
)
def test_pretrained_model_matches_sentencepiece(model_file, texts):
    assert PieceModel.parse(model_file).encodes_words_apart()
    assert_parity(model_file, texts)


@pytest.mark.parametrize("normalises", [False, True])
@pytest.mark.parametrize("byte_fallback", [False, True])
@pytest.mark.parametrize("algorithm", [UNIGRAM, BPE])
def test_model_variants_match_sentencepiece(algorithm, byte_fallback, normalises):
    assert_parity(
        build_small_model(algorithm, byte_fallback, normalises), make_edge_case_texts()
    )


def test_reports_parity_mismatch(monkeypatch):
    monkeypatch.setattr(PieceModel, "_normalizers", lambda model: [])
    assert list(
        PieceCodec(build_small_model(UNIGRAM, True, True)).encode(
            pa.array(["a b", ""])
        )[1]
    ) == [True, False]


def test_decode_skips_control_tokens_and_rejects_out_of_range_ids(model_file):
    codec = PieceCodec(model_file)
    (ids,) = codec.encode(pa.array(["two words"]))[0].to_pylist()
    assert codec.decode(
        pa.array([[1, *ids, 2], None], pa.list_(pa.int32()))
    ).to_pylist() == ["two words", ""]
    with pytest.raises(ValueError, match="between 0 and 31999"):
        codec.decode(pa.array([[32_000]]))


@pytest.mark.parametrize(
    "content", [b"", b"\x0a\x7fcut off", build_small_model(3, False, False)]
)
def test_rejects_invalid_or_unsupported_model_files(content):
    with pytest.raises(ValueError, match="SentencePiece model"):
        PieceModel.parse(content)


@pytest.mark.parametrize("rows", [make_edge_case_documents(), []], ids=["odd", "empty"])
def test_edge_cases_round_trip(spark, model_file, rows):
    encoded_df = encode_texts(
        create_documents_df(spark, rows).withColumnRenamed("score", "parity"),
        model_file,
    )
    decoded_df = decode_tokens(encoded_df.drop("text"), model_file).select(
        "doc_id", "text", "parity", "round_trip"
    )
    assert_rows_equal(
        decoded_df, [(doc_id, text or "", True, True) for doc_id, text in rows]
    )


def test_query_token_ids_match_sentencepiece(spark, corpus_dir, model_file, tmp_path):
    (tmp_path / "own.model").write_bytes(model_file)
    doc_ids, texts = zip(
        *to_sorted_rows(
            read_table(spark, corpus_dir, "documents").select("doc_id", "text")
        )
    )
    expected = zip(
        doc_ids, SentencePieceProcessor(model_proto=model_file).encode(list(texts))
    )
    result_df = queries.encoded_documents(
        spark, corpus_dir, str(tmp_path / "own.model")
    )
    assert_rows_equal(
        result_df,
        [(doc_id, tokens, len(tokens), True, True) for doc_id, tokens in expected],
    )
