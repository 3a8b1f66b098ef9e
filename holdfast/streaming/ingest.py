"""Incremental ingestion of CSV exports into the typed activity table and the quarantine table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.concurrency import run_concurrently
from holdfast.functions.numeric import snap_to_zero, sum_or_zero
from holdfast.sources import exports
from holdfast.sources.exports import DEFAULT_DIALECT, Dialect
from holdfast.sources.stored import AppendTable
from holdfast.sources.tables import DATA_COLUMNS
from holdfast.streaming.job import StreamJob

# Lines without a source ID are assigned one from a range reserved for their batch.
_IDS_PER_BATCH = 1 << 42


def read_export_stream(
    spark: SparkSession,
    input_dir: str,
    files_per_batch: int | None = None,
    dialect: Dialect = DEFAULT_DIALECT,
) -> DataFrame:
    """Stream raw lines from export files as they arrive in ``input_dir``."""
    reader = spark.readStream
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return exports.read_raw_lines(reader, input_dir, dialect)


class ExportLoader(StreamJob):
    """Appends lines from :func:`read_export_stream` to ``activity``, ``quarantine`` or ``empty``.

    The checkpoint tracks processed files, so reloading a directory ingests only new files.
    This also makes :meth:`catch_up` suitable for scheduled batch loads.
    """

    def __init__(
        self, spark: SparkSession, folder: str, dialect: Dialect = DEFAULT_DIALECT
    ):
        super().__init__(folder)
        self._dialect = dialect
        self.activity = AppendTable(
            spark, f"{folder}/activity", exports.ACCEPTED_SCHEMA
        )
        self.quarantine = AppendTable(
            spark, f"{folder}/quarantine", exports.REJECTED_SCHEMA
        )
        self.empty = AppendTable(spark, f"{folder}/empty", exports.EMPTY_SCHEMA)

    def apply(self, batch: DataFrame, commit: int) -> None:
        first_row_id = (commit - 1) * _IDS_PER_BATCH + 1
        lines = exports.parse_and_validate_lines(batch, self._dialect, first_row_id)
        run_concurrently(
            batch.sparkSession,
            [
                lambda: self.activity.append(exports.accepted(lines), commit),
                lambda: self.quarantine.append(exports.rejected(lines), commit),
                lambda: self.empty.append(exports.empty(lines), commit),
            ],
        )

    def result(self) -> DataFrame:
        return build_load_report(self.activity.read(), self.quarantine.read())

    def reconciliation(self) -> DataFrame:
        """Return every non-header line with its ``status`` and, if accepted, its typed values."""
        lines = self.activity.read().withColumn("status", F.lit("accepted"))
        for skipped_lines in (
            self.quarantine.read().withColumnRenamed("reason", "status"),
            self.empty.read().withColumn("status", F.lit("empty")),
        ):
            lines = lines.unionByName(skipped_lines, allowMissingColumns=True)
        source_file = F.col("file_name").alias("source_file")
        return lines.select(source_file, "line_no", "status", *DATA_COLUMNS)


def build_load_report(accepted: DataFrame, rejected: DataFrame) -> DataFrame:
    """Count accepted and rejected lines per file, with the accepted total and date range."""
    lines = accepted.unionByName(rejected, allowMissingColumns=True)
    return lines.groupBy("file_name").agg(
        F.count_if(F.isnull("reason")).alias("accepted"),
        F.count("reason").alias("rejected"),
        snap_to_zero(sum_or_zero("transaction_amount")).alias("total_amount"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
