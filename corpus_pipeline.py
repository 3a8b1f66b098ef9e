"""LLM training data pipeline: filter, deduplicate, decontaminate, mask PII and tokenize documents.

Each stage takes a SparkSession, the previous stage's output and the input table directory.
All stages except the last preserve the input columns. Every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.numeric import named
from holdfast.llm.corpus import deduplicate_by_id, read_documents
from holdfast.llm.decontamination import find_leaks
from holdfast.llm.jaccard import JaccardJoin
from holdfast.llm.language_id import fit_language_identifier, filter_by_language_score
from holdfast.llm.personal_data import mask_personal_data
from holdfast.llm.pieces import encode_documents, load_transducer
from holdfast.operators.lookup import lookup
from holdfast.sources.scratch import materialize
from holdfast.sources.tables import read_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, contains no letters or matches no labelled language."""
    return filter_by_language_score(docs, fit_language_identifier(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the smallest id, per near-duplicate cluster. Null ids are dropped."""
    clusters = JaccardJoin.of(docs).classes()
    return _exclude_documents(
        docs, clusters.where(F.col("doc_id") != F.col("component_id"))
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table or have a null id."""
    return _exclude_documents(
        docs, find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    )


def mask_private_spans(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholder tags and recompute ``n_chars``. No rows are dropped."""
    return mask_personal_data(docs).withColumn("n_chars", F.length("text").cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens`` columns. Null or empty text produces no tokens."""
    encoded = encode_documents(docs, load_transducer(spark), keep=docs.columns)
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", mask_private_spans),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output to shared storage."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    excluded_ids = materialize(excluded_docs.select("doc_id").distinct())
    deduped = deduplicate_by_id(
        docs, [name for name in docs.columns if name not in ("doc_id", "text")]
    )
    filtered = lookup(deduped, excluded_ids, "doc_id", spread_by="doc_id", how="anti")
    return filtered.select(*map(named, docs.columns))
