"""SentencePiece encoding and decoding of documents, without a shuffle."""

import os
from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from holdfast.llm.corpus import CHUNK_BYTES, map_texts
from holdfast.llm.piece_model import PieceModel
from holdfast.llm.piece_transducer import PieceTransducer

TOKENIZER_DIR_VARIABLE = "TOKENIZER_DIR"
DEFAULT_MODEL = "piece_bpe_32k.model"


def load_transducer(
    spark: SparkSession, model_path: str | None = None
) -> PieceTransducer:
    """Load and compile a SentencePiece model from any path Spark can read.

    Defaults to ``DEFAULT_MODEL`` in the local directory set by the ``TOKENIZER_DIR`` environment
    variable.
    """
    if model_path is not None:
        content = spark.read.format("binaryFile").load(model_path).first()["content"]
    elif tokenizer_dir := os.environ.get(TOKENIZER_DIR_VARIABLE):
        with open(os.path.join(tokenizer_dir, DEFAULT_MODEL), "rb") as file:
            content = file.read()
    else:
        raise ValueError(f"Give a model_path, or set {TOKENIZER_DIR_VARIABLE}")
    return PieceTransducer(PieceModel.parse(bytes(content)))


def encode_documents(
    docs: DataFrame, transducer: PieceTransducer, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Tokenize each document and return the ``keep`` columns plus ``token_ids``.

    A null or empty text produces no tokens.
    """
    schema = "token_ids array<int>"
    return map_texts(
        docs, lambda texts: [transducer.encode(texts)], schema, keep, CHUNK_BYTES // 2
    )


def encode_and_verify(docs: DataFrame, transducer: PieceTransducer) -> DataFrame:
    """Tokenize each document and check that decoding reproduces the original text.

    Returns ``doc_id``, ``token_ids`` and a boolean ``round_trip`` column. Both steps run in the
    same Python worker, so the token IDs are transferred only once.
    """

    def check_round_trip(texts: pa.Array) -> list[pa.Array]:
        ids = transducer.encode(texts)
        return [ids, pc.equal(transducer.decode(ids), texts)]

    return map_texts(docs, check_round_trip, "token_ids array<int>, round_trip boolean")


def decode_documents(encoded_df: DataFrame, transducer: PieceTransducer) -> DataFrame:
    """Add a ``text`` column decoded from ``token_ids``.

    The result matches the text that was encoded, except that the vocabulary's space marker decodes
    to a space. Null or empty lists and control pieces produce no text. Null or out-of-vocabulary
    IDs decode as the unknown piece, and each invalid UTF-8 byte is replaced with U+FFFD.
    """
    keep = encoded_df.columns
    ids_per_chunk = CHUNK_BYTES // 4
    return map_texts(
        encoded_df,
        lambda ids: [transducer.decode(ids)],
        "text string",
        keep,
        ids_per_chunk,
        "token_ids",
    )
