"""Write tables as standard CSV for other tools, and read them back losslessly."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Escape quotes by doubling instead of with backslashes, and disable the writer's default trimming.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with CSV part files, each with a header. Nulls become empty fields."""
    df.write.options(**_CSV_OPTIONS).mode("overwrite").csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read :func:`write_csv` output, failing if a record or header does not match the schema."""
    reader = spark.read.options(**_CSV_OPTIONS).schema(schema)
    return reader.csv(path, multiLine=True, enforceSchema=False, mode="FAILFAST")
