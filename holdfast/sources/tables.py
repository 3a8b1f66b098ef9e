"""Input table schemas and Parquet readers."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

ACCOUNT_ID = "account_id"
DATA_COLUMNS = (
    "customer_id",
    "date",
    "issuing_date",
    "transaction_amount",
    "plan_type",
    "churn",
)
DATA_SCHEMA = (
    "customer_id string, date timestamp_ntz, issuing_date timestamp_ntz, "
    "transaction_amount double, plan_type string, churn int"
)

# Training tables such as account_profiles are omitted: their features are inferred from the data.
SCHEMAS = {
    "activity": f"row_id bigint, {DATA_SCHEMA}",
    "activity_feed": f"delivery_id bigint, arrived_at timestamp_ntz, row_id bigint, {DATA_SCHEMA}",
    "score_log": (
        "score_id bigint, model_name string, customer_id string, scored_at timestamp_ntz, "
        "probability double, prediction double, label double"
    ),
    "explain_requests": "request_id bigint, account_id bigint, requested_at timestamp_ntz",
    "probe_log": "probe_id bigint, account_id bigint, changed array<string>, probability double",
}


def table_path(tables_dir: str, name: str) -> str:
    """Return the path to a table's Parquet file or directory."""
    return f"{tables_dir}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read an input table, with its declared schema if it has one."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(table_path(tables_dir, name))


def create_local_table(
    spark: SparkSession, schema: str, rows: Iterable[Sequence] = ()
) -> DataFrame:
    """Create a small or empty DataFrame from local rows, such as fitted parameters.

    The data is embedded in the plan, so the optimizer knows its size and no Python worker starts.
    """
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
