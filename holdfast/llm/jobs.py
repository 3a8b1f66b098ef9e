"""Prebuilt jobs for a directory of ``documents``, ``labels`` and ``benchmark`` tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.llm.corpus import read_documents
from holdfast.llm.decontamination import find_leaks, flag_contamination
from holdfast.llm.jaccard import JaccardJoin
from holdfast.llm.language_id import fit_language_identifier, identify_languages
from holdfast.llm.language_model import PitmanYorModel
from holdfast.llm.licenses import scan_licenses
from holdfast.llm.personal_data import find_personal_data
from holdfast.llm.pieces import encode_and_verify, load_transducer
from holdfast.llm.repeats import remove_repeats
from holdfast.llm.toxicity import fit_toxicity, score_toxicity
from holdfast.sources.tables import read_table

# The most common license names and PII types, which the reports count separately.
BASE_LICENSE_NAMES = ("mit license", "apache license", "general public license")
BASE_PERSONAL_KINDS = ("email", "ip", "card", "phone")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on 80% of the labels."""
    docs = read_documents(spark, tables_dir)
    labels = read_table(spark, tables_dir, "labels")
    held_out = _assign_fold(5) == 0
    scored = score_toxicity(docs, fit_toxicity(docs, labels.where(~held_out)))
    predicted = (F.col("score") >= 0.5).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def tokenized_documents(
    spark: SparkSession, tables_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and check that they decode to the original text."""
    docs = read_documents(spark, tables_dir)
    encoded = encode_and_verify(docs, load_transducer(spark, model_path))
    n_tokens = F.size("token_ids").cast("long").alias("n_tokens")
    return encoded.select("doc_id", n_tokens, "token_ids", "round_trip")


def license_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report licenses each document mentions or reproduces, with positions for the most common."""
    scanned = scan_licenses(read_documents(spark, tables_dir))
    base_mentions = F.filter(
        "mentions", lambda mention: mention["phrase"].isin(*BASE_LICENSE_NAMES)
    )
    return scanned.withColumn("base", base_mentions).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.word").alias("first_word"),
        F.array_max("base.word").alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct("base.label")), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def personal_data_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report each document's PII spans, with counts and a digest for the most common types."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return find_personal_data(read_documents(spark, tables_dir)).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_PERSONAL_KINDS
        ],
        F.sha2(format_spans(filter_spans(*BASE_PERSONAL_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items and list the matching item ids."""
    docs = read_documents(spark, tables_dir)
    return flag_contamination(
        docs, find_leaks(docs, read_table(spark, tables_dir, "benchmark"))
    )


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report how much of each document duplicates earlier ones, with a digest of the remainder."""
    return remove_repeats(read_documents(spark, tables_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster near duplicates using a Jaccard threshold of 0.85 on four-word shingles."""
    docs = read_documents(spark, tables_dir)
    return JaccardJoin.of(docs, shingle_words=4, threshold=0.85).classes()


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each document's probability and perplexity with a model fit on 90% of the corpus."""
    docs = read_documents(spark, tables_dir)
    held_out = _assign_fold(10) == 0
    model = PitmanYorModel.fit(docs.where(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.shared.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 75% of the corpus."""
    docs = read_documents(spark, tables_dir)
    held_out = _assign_fold(4) == 2
    predicted = identify_languages(docs, fit_language_identifier(docs.where(~held_out)))
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def _assign_fold(n_folds: int) -> Column:
    """Assign each document to a deterministic fold based only on its id."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds
