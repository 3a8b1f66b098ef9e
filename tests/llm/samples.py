"""Helpers for building small document DataFrames. All text is synthetic test data."""

import random
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from holdfast.sources.tables import create_local_table

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "x",
    "?!",
    "ÉÀ 😀 標準 b\x00c",
    "a" * 3000,
    "to be " * 2000,
]
# Names that the operators use for their own columns.
CONFLICTING_COLUMNS = (
    "score size count bucket group label words spans start token_ids a.b".split()
)


def generate_text(
    seed: int, n_words: int, syllables: str = "ba de ki lo mu na pe ri so tu"
) -> str:
    """Generate random text in which even short word n-grams are unlikely to repeat."""
    rng = random.Random(seed)
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def replace_words(text: str, *positions: int, word: str = "edit") -> str:
    """Replace the words at the given positions with ``word``."""
    return " ".join(
        word if i in positions else original for i, original in enumerate(text.split())
    )


def create_documents_df(
    spark: SparkSession, rows: Mapping[int, str | None] | Iterable[tuple]
) -> DataFrame:
    """Create a DataFrame of ``doc_id`` and ``text`` with at most three partitions.

    Extra columns are included to expose column name collisions.
    """
    pairs = rows.items() if isinstance(rows, Mapping) else rows
    df = create_local_table(spark, "doc_id long, text string", pairs).coalesce(3)
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("clash")))


def index_by_id(df: DataFrame) -> dict[int, Row]:
    rows = df.collect()
    rows_by_id = {row.doc_id: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id
