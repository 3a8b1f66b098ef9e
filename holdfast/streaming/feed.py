"""Streaming jobs for the change feed of late transactions and corrections.

Feed records may be duplicated or arrive out of order.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.dates import month_start
from holdfast.functions.numeric import snap_to_zero, finite_or_null, sum_or_zero
from holdfast.functions.tiers import plan_group
from holdfast.ml.classifiers import ChurnModel
from holdfast.operators.features import latest_features
from holdfast.operators.ledger import Ledger
from holdfast.settings import DEFAULT_SETTINGS, FeatureSettings
from holdfast.sources.scratch import materialize
from holdfast.sources.stored import KeyedTable
from holdfast.sources.tables import DATA_COLUMNS
from holdfast.streaming.job import StreamJob

_SCORES_SCHEMA = (
    "customer_id string, row_id bigint, total_transactions bigint, "
    "probability double, prediction int"
)
_TOTALS_KEYS = ["month", "plan_group", "exponent"]
_TOTALS_SCHEMA = "month date, plan_group string, exponent bigint, n_rows bigint, units decimal(38, 0)"
_MIN_REVENUE = 1e-6


class FeedUpsert(StreamJob):
    """Upserts the latest version of each row into a ledger initialized from ``snapshot``."""

    def __init__(self, folder: str, snapshot: DataFrame):
        super().__init__(folder)
        self.ledger = Ledger(f"{folder}/ledger", snapshot)

    def apply(self, batch: DataFrame, commit: int) -> None:
        self.ledger.merge(batch, commit)

    def result(self) -> DataFrame:
        return self.ledger.rows().select(
            "row_id", "delivery_id", "arrived_at", *DATA_COLUMNS
        )


class MonthlyTotals(FeedUpsert):
    """Maintains row counts and revenue per month and plan group, retracting superseded rows.

    Subtracting doubles could leave permanent rounding error in a month after a typo is corrected.
    Each amount is therefore stored as an integer multiple of a power of two and summed exactly.
    """

    def __init__(self, folder: str, snapshot: DataFrame):
        super().__init__(folder, snapshot)
        self.totals = KeyedTable(
            snapshot.sparkSession,
            f"{folder}/totals",
            _TOTALS_SCHEMA,
            _TOTALS_KEYS,
            buckets=1,
        )
        self.totals.overwrite(
            _aggregate_totals(_compute_deltas(self.ledger.rows(up_to=0), +1)), commit=0
        )

    def apply(self, batch: DataFrame, commit: int) -> None:
        super().apply(batch, commit)
        changes = self.ledger.changes(commit)
        partial_totals = (
            self.totals.read(commit - 1)
            .unionByName(_compute_deltas(changes, +1))
            .unionByName(_compute_deltas(changes.select("replaced.*"), -1))
        )
        self.totals.overwrite(_aggregate_totals(partial_totals), commit)

    def result(self) -> DataFrame:
        revenue = sum_or_zero(F.expr("double(units) * pow(2, exponent)"))
        grouped_totals = self.totals.read().groupBy("month", "plan_group")
        return grouped_totals.agg(
            F.sum("n_rows").alias("n_rows"),
            sum_or_zero(F.when(F.isnotnull("exponent"), F.col("n_rows"))).alias(
                "n_amounts"
            ),
            snap_to_zero(revenue, _MIN_REVENUE).alias("revenue"),
        )


class Rescoring(FeedUpsert):
    """Maintains an up-to-date churn score for every customer seen in the feed."""

    def __init__(
        self,
        folder: str,
        snapshot: DataFrame,
        model: ChurnModel,
        settings: FeatureSettings = DEFAULT_SETTINGS,
    ):
        super().__init__(folder, snapshot)
        spark = snapshot.sparkSession
        self.scores = KeyedTable(
            spark, f"{folder}/scores", _SCORES_SCHEMA, ["customer_id"]
        )
        self._model = model
        self._settings = settings

    def apply(self, batch: DataFrame, commit: int) -> None:
        super().apply(batch, commit)
        # Also rescore a scored customer when a correction reassigns their row to another customer.
        previous_ids = self.ledger.changes(commit).select("replaced.customer_id")
        stale_scores = self.scores.read(commit - 1, only=previous_ids)
        incoming_ids = batch.select("customer_id").dropna()
        affected_ids = materialize(
            incoming_ids.union(stale_scores.select("customer_id")).distinct()
        )

        features = latest_features(
            self.ledger.histories_of(affected_ids, commit), self._settings
        )
        self.scores.upsert(self._model.score(features), commit, removed=affected_ids)

    def result(self) -> DataFrame:
        return self.scores.read()


def _compute_deltas(activity: DataFrame, sign: int) -> DataFrame:
    """Compute each dated row's delta to the totals. A negative ``sign`` retracts the row."""
    amount = finite_or_null("transaction_amount")
    # Each factor-of-256 range of amounts shares a unit finer than their least significant bit.
    magnitude = F.floor(F.coalesce(F.log2(F.abs(amount)), F.lit(0)) / 8) * 8
    exponent = F.when(amount.isNotNull(), F.greatest(magnitude - 53, F.lit(-1074)))
    units = (amount / F.pow(2, exponent)).cast("long") * sign
    return activity.where("date IS NOT NULL").select(
        month_start("date").alias("month"),
        plan_group("plan_type").alias("plan_group"),
        exponent.alias("exponent"),
        F.lit(sign).alias("n_rows"),
        units.cast("decimal(38, 0)").alias("units"),
    )


def _aggregate_totals(partial_totals: DataFrame) -> DataFrame:
    totals = partial_totals.groupBy(_TOTALS_KEYS).agg(
        *[F.sum(name).alias(name) for name in ("n_rows", "units")]
    )
    return totals.where("n_rows > 0")
