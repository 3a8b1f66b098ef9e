"""Read and write evaluation reports as nested JSON."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.operators.metrics import (
    REPORT_ENTRIES,
    SUMMARY_METRICS,
    REPORT_MEASURES,
    nested_report,
)

_SUFFIX = "_metrics.json"
_MAX_LABEL_LENGTH = 64
_ENTRY_TYPE = (
    "struct<" + ", ".join(f"`{measure}`: double" for measure in REPORT_MEASURES) + ">"
)
_SCHEMA = ", ".join(
    [
        *(f"`{entry}` {_ENTRY_TYPE}" for entry in REPORT_ENTRIES),
        *(f"{metric} double" for metric in SUMMARY_METRICS),
        "model_name string",
        "report string",
    ]
)


def write_reports(confusion_counts: DataFrame, folder: str) -> None:
    """Overwrite the folder with one report per ``model_name`` in the confusion counts.

    Each report is written to the partition ``report=<name>_metrics.json``, with the name
    URL-encoded. A name too long for a path is truncated and given a hash suffix, and the full name
    is stored inside the report.
    """
    model_name = F.col("model_name")
    encoded_name = F.url_encode(model_name)
    is_too_long = F.length(encoded_name) > _MAX_LABEL_LENGTH
    truncated_name = F.concat(
        F.substring(encoded_name, 1, _MAX_LABEL_LENGTH), F.lit("-"), F.md5(model_name)
    )
    label = F.when(is_too_long, truncated_name).otherwise(encoded_name)
    reports = nested_report(confusion_counts, ["model_name"]).withColumns(
        {
            "report": F.concat(label, F.lit(_SUFFIX)),
            "model_name": F.when(is_too_long, model_name),
        }
    )
    writer = reports.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy("report").json(folder, ignoreNullFields=True)


def read_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten the folder's reports into one (``model_name``, ``path``, ``value``) row per metric."""
    label = F.regexp_replace("report", rf"\Q{_SUFFIX}\E\z", "")
    metric_cols = {metric: F.col(metric) for metric in SUMMARY_METRICS} | {
        f"{entry}/{measure}": F.col(f"`{entry}`.`{measure}`")
        for entry in REPORT_ENTRIES
        for measure in REPORT_MEASURES
    }
    metrics_by_path = F.map_from_arrays(
        F.lit(list(metric_cols)), F.array(*metric_cols.values())
    )
    reports = spark.read.schema(_SCHEMA).json(folder, mode="FAILFAST")
    return reports.select(
        F.coalesce("model_name", F.url_decode(label)).alias("model_name"),
        F.explode(metrics_by_path).alias("path", "value"),
    )
