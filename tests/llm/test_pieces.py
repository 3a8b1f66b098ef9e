import itertools
import os
import random
import struct
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from holdfast.llm.piece_model import SPACE_MARK, PieceType, PieceModel
from holdfast.llm.piece_transducer import PieceTransducer
from holdfast.llm.pieces import (
    DEFAULT_MODEL,
    decode_documents,
    encode_documents,
    load_transducer,
)
from tests.llm.samples import EDGE_CASE_TEXTS, create_documents_df, generate_text

FRAGMENTS = [
    " ",
    "   ",
    " " * 15,
    "\n",
    "\r",
    SPACE_MARK,
    *"the ing a = -- <s> 12".split(),
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4)).map("".join)


@pytest.fixture(scope="module")
def model_path():
    return str(Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_MODEL)


@pytest.fixture(scope="module")
def transducer(spark, model_path):
    return load_transducer(spark, model_path)


@pytest.fixture(scope="module")
def library(model_path):
    return SentencePieceProcessor(model_file=model_path)


def build_unigram_model(scores, trainer=b"\x98\x02\x01"):
    """Serialize a synthetic unigram model, with byte fallback enabled by default."""
    entries = [
        ("<unk>", 0, PieceType.UNKNOWN),
        *((f"<0x{b:02X}>", 0, PieceType.BYTE) for b in range(256)),
    ]
    entries += [(piece, score, PieceType.NORMAL) for piece, score in scores.items()]
    model_proto = b""
    for piece, score, piece_type in entries:
        text = piece.encode()
        entry = struct.pack(
            f"<BB{len(text)}sBfBB", 0x0A, len(text), text, 0x15, score, 0x18, piece_type
        )
        model_proto += bytes([0x0A, len(entry)]) + entry
    return model_proto + bytes([0x12, len(trainer)]) + trainer


@settings(deadline=None, max_examples=150)
@given(st.lists(TEXTS, min_size=1))
def test_bpe_encoding_matches_sentencepiece(transducer, library, texts):
    assert transducer.encode(pa.array(texts)).to_pylist() == library.encode(texts)


def test_encoding_matches_sentencepiece_for_concatenated_pieces_and_spaces(
    transducer, library
):
    rng = random.Random(0)
    texts = [library.decode(rng.choices(range(259, 32_000), k=20)) for _ in range(3000)]
    texts += [" " * count + suffix for count in range(70) for suffix in ("", "x", "\n")]
    assert transducer.encode(pa.array(texts)).to_pylist() == library.encode(texts)


def test_decoding_matches_sentencepiece_for_arbitrary_ids(transducer, library):
    rng = random.Random(0)
    sequences = [
        rng.choices([*range(300), *[0, 1, 28705] * 30], k=i % 7) for i in range(3000)
    ]
    decoded = transducer.decode(pa.array(sequences, pa.list_(pa.int32())))
    assert decoded.to_pylist() == [library.decode(ids) for ids in sequences]
    decoded_invalid = transducer.decode(
        pa.array([None, [None], [-1], [10**6]], pa.list_(pa.int32()))
    )
    assert decoded_invalid.to_pylist() == ["", *[library.decode([0])] * 3]


def test_unigram_segmentation_matches_sentencepiece():
    rng = random.Random(0)
    stems = [
        "".join(letters)
        for n in range(4)
        for letters in itertools.product("abc", repeat=n)
    ]
    pieces = [
        prefix + stem for stem in stems for prefix in ("", SPACE_MARK) if prefix + stem
    ]
    model_proto = build_unigram_model({piece: -rng.uniform(2, 12) for piece in pieces})
    library = SentencePieceProcessor(model_proto=model_proto)
    transducer = PieceTransducer(PieceModel.parse(model_proto))
    texts = ["".join(rng.choices("aabbcc  é", k=i % 30)) for i in range(500)]
    encoded = transducer.encode(pa.array(texts))
    for actual, expected in zip(encoded.to_pylist(), library.encode(texts)):
        assert sorted(actual) == sorted(expected)
    assert transducer.decode(encoded).to_pylist() == [
        " ".join(text.split()) for text in texts
    ]


def test_rejects_model_without_byte_fallback():
    with pytest.raises(ValueError, match="no byte fallback"):
        PieceModel.parse(build_unigram_model({"a": -1.0}, trainer=b""))


def test_document_encode_decode_round_trip(spark, transducer, library):
    rows = [
        *enumerate([generate_text(1, 100_000), *EDGE_CASE_TEXTS]),
        (None, "again"),
        (None, "again"),
    ]
    encoded_df = encode_documents(create_documents_df(spark, rows), transducer)
    assert decode_documents(encoded_df, transducer).collect() == [
        (doc_id, library.encode(text or ""), text or "") for doc_id, text in rows
    ]
