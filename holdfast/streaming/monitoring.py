"""Performance monitoring for deployed models as ground-truth labels arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.dates import week_start
from holdfast.functions.measures import OUTCOMES
from holdfast.operators.metrics import confusion_counts, with_summary_metrics
from holdfast.operators.score_log import get_class_entries
from holdfast.sources.stored import KeyedTable
from holdfast.streaming.job import StreamJob

_KEYS = ["model_name", "week_start"]
_ENTRY_SCHEMA = "score_id bigint, model_name string, week_start date, label double, prediction double"
_METRICS_SCHEMA = (
    "model_name string, week_start date, tp bigint, fp bigint, fn bigint, tn bigint, "
    "accuracy double, f1 double"
)


class WeeklyMetrics(StreamJob):
    """Maintains each model's weekly confusion counts, accuracy and F1 from the score log stream.

    Duplicates can arrive arbitrarily late, so every counted entry is stored for deduplication by ID.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(folder)
        self.counted = KeyedTable(
            spark, f"{folder}/counted", _ENTRY_SCHEMA, ["score_id"]
        )
        self.table = KeyedTable(
            spark, f"{folder}/metrics", _METRICS_SCHEMA, _KEYS, buckets=1
        )

    def apply(self, batch: DataFrame, commit: int) -> None:
        scores = batch.withColumn("week_start", week_start("scored_at")).dropna(
            subset="week_start"
        )
        seen_entries = self.counted.read(commit - 1, only=batch)
        new_entries = get_class_entries(scores, "week_start").join(
            seen_entries, "score_id", "anti"
        )
        self.counted.upsert(new_entries, commit)

        batch_counts = confusion_counts(self.counted.changes(commit), _KEYS)
        counts = (
            self.table.read(commit - 1)
            .select(batch_counts.columns)
            .unionByName(batch_counts)
        )
        totals = counts.groupBy(_KEYS).agg(
            *[F.sum(name).alias(name) for name in OUTCOMES]
        )
        self.table.overwrite(with_summary_metrics(totals), commit)

    def result(self) -> DataFrame:
        return self.table.read()
