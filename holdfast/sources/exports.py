"""Read the ledger's CSV exports, where each file has its own header and column order.

The header is a file's first non-empty line. Every subsequent line is classified as accepted,
rejected with a reason, or empty. Row IDs come from the ``row_id`` column if the file has one.
Otherwise they are generated sequentially, ordered by file path and line position. Files with and
without IDs should not share a folder. Multiline records are not supported: a line break inside a
quoted field produces malformed lines.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from holdfast.functions import csv_text
from holdfast.operators.lookup import lookup
from holdfast.sources.scratch import materialize
from holdfast.sources.tables import DATA_COLUMNS, DATA_SCHEMA

EMPTY_SCHEMA = "file_name string, line_no bigint"
ACCEPTED_SCHEMA = f"row_id bigint, {EMPTY_SCHEMA}, {DATA_SCHEMA}"
REJECTED_SCHEMA = f"row_id bigint, {EMPTY_SCHEMA}, reason string, line string"

_EMPTY = "empty"
_LINEAGE_COLUMNS = ("row_id", "file_name", "line_no")


@dataclass(frozen=True)
class Dialect:
    """CSV format options for a set of exports.

    Attributes:
        date_format: A Spark datetime pattern for non-ISO dates, such as ``M/d/yyyy``.
        line_sep: A custom line separator. Defaults to any standard line ending.
        own_ids: Whether to read IDs from a ``row_id`` column. If false, it is ignored like any
            other extra column.
    """

    date_format: str | None = None
    line_sep: str | None = None
    own_ids: bool = True


DEFAULT_DIALECT = Dialect()


def read_raw_lines(
    reader: DataFrameReader | DataStreamReader,
    path: str,
    dialect: Dialect = DEFAULT_DIALECT,
) -> DataFrame:
    """Read lines from a file or recursively from a folder, with file path and block offset."""
    text_df = reader.text(path, lineSep=dialect.line_sep, recursiveFileLookup=True)
    return text_df.selectExpr(
        "value AS line",
        "_metadata.file_path AS path",
        "_metadata.file_block_start AS block",
    )


def parse_and_validate_lines(
    lines: DataFrame, dialect: Dialect = DEFAULT_DIALECT, first_row_id: int = 1
) -> DataFrame:
    """Parse and validate the output of :func:`read_raw_lines`.

    Filter the result with :func:`accepted`, :func:`rejected` and :func:`empty`. It is materialized
    once because it feeds several outputs, and pushing a ``reason`` predicate down to the scan
    would parse each line repeatedly.
    """
    return _number(
        _validate(_map_fields_to_columns(lines, dialect), dialect), first_row_id
    )


def accepted(parsed_df: DataFrame) -> DataFrame:
    """Return the valid, typed activity rows as ``ACCEPTED_SCHEMA``."""
    return parsed_df.where("reason IS NULL").select(*_LINEAGE_COLUMNS, *DATA_COLUMNS)


def rejected(parsed_df: DataFrame) -> DataFrame:
    """Return the invalid lines, with any leading ID stripped, as ``REJECTED_SCHEMA``."""
    return parsed_df.where(F.col("reason") != _EMPTY).select(
        *_LINEAGE_COLUMNS, "reason", "line"
    )


def empty(parsed_df: DataFrame) -> DataFrame:
    """Return the zero-length lines as ``EMPTY_SCHEMA``."""
    return parsed_df.where(F.col("reason") == _EMPTY).select("file_name", "line_no")


def scan_exports(
    spark: SparkSession, path: str, dialect: Dialect = DEFAULT_DIALECT
) -> DataFrame:
    """Return the well-formed export lines, with the activity columns as untrimmed strings."""
    mapped_df = _map_fields_to_columns(
        read_raw_lines(spark.read, path, dialect), dialect
    )
    return accepted(_number(mapped_df, first_row_id=1))


def read_exports(
    spark: SparkSession, path: str, dialect: Dialect = DEFAULT_DIALECT
) -> DataFrame:
    """Read a file, or all files under a folder, and apply :func:`parse_and_validate_lines`."""
    return parse_and_validate_lines(read_raw_lines(spark.read, path, dialect), dialect)


def _map_fields_to_columns(lines: DataFrame, dialect: Dialect) -> DataFrame:
    """Map each line's fields to the activity columns by header name, keeping them as strings.

    ``reason`` records why a line could not be mapped, and is null otherwise. Headers are parsed in
    a first pass and joined to the lines, so a large file can still be read in parallel.
    """
    line = F.col("line")
    id_index = F.col("id_place") if dialect.own_ids else F.lit(-1)
    indexed_df = lines.withColumn("place", F.monotonically_increasing_id())
    fields_df = lookup(
        indexed_df, materialize(_parse_headers(indexed_df)), "path", spread_by="place"
    )
    fields_df = fields_df.withColumn("fields", csv_text.split_fields(line))

    # A leading ID can be recovered even if the rest of the line is malformed.
    id_text = F.when(id_index == 0, F.substring_index(line, ",", 1))
    source_id = csv_text.unquote(id_text.otherwise(F.get("fields", id_index))).try_cast(
        "long"
    )
    has_id = F.isnotnull("own_id")
    is_well_formed = F.size("fields").eqNullSafe(F.col("width")) & (
        has_id | (id_index < 0)
    )
    reason = (
        F.when(line == "", _EMPTY)
        .when(F.isnull("places"), "bad_header")
        .when(~is_well_formed, "bad_line")
    )
    line_without_id = F.when(
        has_id & (id_index == 0), F.substr(line, F.instr(line, ",") + 1)
    )
    mapped_df = fields_df.withColumn("own_id", source_id).select(
        F.struct("path", "block").alias("split"),
        "place",
        "own_id",
        (id_index >= 0).alias("has_ids"),
        "file_name",
        F.coalesce(line_without_id, line).alias("line"),
        reason.alias("reason"),
        *[
            csv_text.unquote(F.expr(f"get(fields, places[{i}])")).alias(name)
            for i, name in enumerate(DATA_COLUMNS)
        ],
    )
    return mapped_df.withColumns(
        {name: csv_text.null_if_missing(F.col(name)) for name in DATA_COLUMNS}
    )


def _validate(bound: DataFrame, dialect: Dialect) -> DataFrame:
    """Parse the mapped fields into their types and set ``reason`` to the first failed rule."""
    typed_cols = {
        "date": csv_text.parse_timestamp(F.col("date"), dialect.date_format),
        "issuing_date": csv_text.parse_timestamp(
            F.col("issuing_date"), dialect.date_format
        ),
        "transaction_amount": csv_text.parse_amount(F.col("transaction_amount")),
        "churn": csv_text.parse_label(F.col("churn")),
    }
    parsed_df = bound.withColumns(
        {f"_{name}": value for name, value in typed_cols.items()}
    )

    def has_parse_error(name: str) -> Column:
        return F.isnotnull(name) & F.isnull(f"_{name}")

    failed_rule = (
        F.when(F.isnull("customer_id"), "no_customer")
        .when(has_parse_error("date") | has_parse_error("issuing_date"), "bad_date")
        .when(has_parse_error("transaction_amount"), "bad_amount")
        .when(has_parse_error("churn"), "bad_label")
    )
    validated_df = parsed_df.withColumn("reason", F.coalesce("reason", failed_rule))
    return validated_df.withColumns(
        {name: F.col(f"_{name}") for name in typed_cols}
    ).select(bound.columns)


def _parse_headers(indexed_df: DataFrame) -> DataFrame:
    """Return one row per file header, with its field count and the index of each known column."""
    # Lines that cannot be a usable header fall into one group per block, which keeps this a small
    # hash aggregation instead of a sort of every line.
    line = F.col("line")
    candidate = F.when(line.contains("row_id") | line.contains(DATA_COLUMNS[0]), line)
    headers = (
        indexed_df.where(line != "")
        .groupBy("path", "block", candidate.alias("header"))
        .agg(F.min("place").alias("place"))
        .groupBy("path")
        .agg(F.min_by("header", F.struct("block", "place")).alias("header"))
    )

    header_names = F.transform(csv_text.split_fields(F.col("header")), csv_text.unquote)
    matched_names = F.sort_array(
        F.filter("names", lambda name: name.isin(*DATA_COLUMNS))
    )
    column_indices = F.array(
        *[F.array_position("names", name) - 1 for name in DATA_COLUMNS]
    )
    id_index = F.when(F.col("header").startswith("row_id,"), 0).otherwise(
        F.coalesce(F.array_position("names", "row_id") - 1, F.lit(-1))
    )
    return headers.withColumn("names", header_names).select(
        "path",
        _export_name(F.col("path")).alias("file_name"),
        id_index.cast("int").alias("id_place"),
        F.size("names").alias("width"),
        F.when(
            matched_names == F.lit(sorted(DATA_COLUMNS)),
            column_indices.cast("array<int>"),
        ).alias("places"),
    )


def _export_name(uri: Column) -> Column:
    """Extract the file name, or the parent folder name for a Spark or Hadoop part file."""
    name = F.substring_index(F.regexp_replace(uri, r"/part-\d{5}[^/]*\z", ""), "/", -1)
    return F.coalesce(F.try_url_decode(F.replace(name, F.lit("+"), F.lit("%2B"))), name)


def _number(parsed_df: DataFrame, first_row_id: int) -> DataFrame:
    """Return the lines after each header with ``line_no`` and ``row_id``, without shuffling them.

    The input is materialized first to preserve read order, since a second scan may split the files
    differently. The windows process only one row per input split, and Spark already holds the list
    of splits on the driver for planning.
    """
    materialized_df = materialize(
        parsed_df.withColumn("line", F.when(F.isnotnull("reason"), F.col("line")))
    )
    is_non_empty = ~F.col("reason").eqNullSafe(_EMPTY)
    file_window = Window.partitionBy("split.path")
    split_offsets = (
        materialized_df.groupBy("split")
        .agg(
            F.count("*").alias("n"),
            F.max("place").alias("last_place"),
            F.min(F.when(is_non_empty, F.col("place"))).alias("first_filled"),
        )
        .withColumn("last_no", F.sum("n").over(file_window.orderBy("split.block")))
        .withColumn(
            "header_no",
            F.min(F.expr("last_no - last_place + first_filled")).over(file_window),
        )
        .withColumn(
            "n_data",
            F.expr("if(last_no > header_no, least(n, last_no - header_no), 0)"),
        )
        .withColumn(
            "last_id", first_row_id - 1 + F.sum("n_data").over(Window.orderBy("split"))
        )
        .select("split", "last_place", "last_no", "header_no", "last_id")
    )
    numbered_df = lookup(
        materialized_df, materialize(split_offsets), "split", spread_by="place"
    ).withColumns(
        {
            "line_no": F.expr("last_no - last_place + place"),
            "row_id": F.expr("if(has_ids, own_id, last_id - last_place + place)"),
        }
    )
    return numbered_df.where("line_no > header_no").select(
        *_LINEAGE_COLUMNS, "reason", "line", *DATA_COLUMNS
    )
