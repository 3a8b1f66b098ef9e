"""Streaming jobs that maintain per-customer state from out-of-order transactions.

Each batch is reduced before the shuffle, so a skewed customer key does not become a bottleneck.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from holdfast.functions.dates import days
from holdfast.functions.numeric import snap_to_zero, sum_or_zero
from holdfast.functions.tiers import is_premium, downgraded_from_premium
from holdfast.operators.history import get_dated_rows, get_customer_rows
from holdfast.operators.latest import top_k_per_group
from holdfast.operators.lookup import lookup
from holdfast.settings import DEFAULT_SETTINGS, FeatureSettings
from holdfast.sources.scratch import materialize
from holdfast.sources.stored import KeyedTable
from holdfast.streaming.job import StreamJob

_STATE_SCHEMA = (
    "customer_id string, n_rows bigint, n_amounts bigint, mean double, squares double, "
    "min_amount double, max_amount double, first_transaction timestamp_ntz, "
    "last_transaction_date timestamp_ntz, distinct_plans bigint, n_premium bigint"
)
_WARNING_SIGNS_SCHEMA = (
    "customer_id string, short_avg double, long_avg double, trend_score double, "
    "last_plan string, previous_plan string, is_downgraded int, "
    "recent array<struct<date: timestamp_ntz, row_id: bigint, amount: double, plan: string>>"
)
_SESSIONS_SCHEMA = (
    "customer_id string, spell_start timestamp_ntz, spell_end timestamp_ntz, "
    "n_rows bigint, total_amount double"
)


class CustomerState(StreamJob):
    """Maintains lifetime aggregates per customer by merging in each batch's aggregates.

    State rows have a fixed size. Each customer's distinct plans are stored in a separate table.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(folder)
        self.table = KeyedTable(
            spark, f"{folder}/state", _STATE_SCHEMA, ["customer_id"]
        )
        self._pair = ["customer_id", "plan_type"]
        self.plans = KeyedTable(
            spark, f"{folder}/plans", "customer_id string, plan_type string", self._pair
        )

    def apply(self, batch: DataFrame, commit: int) -> None:
        transactions = get_customer_rows(batch)
        amount = F.col("transaction_amount")
        existing_plans = self.plans.read(commit - 1, only=transactions)
        batch_plans = transactions.select(self._pair).dropna().distinct()
        self.plans.upsert(batch_plans.join(existing_plans, self._pair, "anti"), commit)

        new_plans = self.plans.changes(commit).groupBy("customer_id")
        batch_summary = transactions.groupBy("customer_id").agg(
            F.count("*").alias("n_rows"),
            F.count(amount).alias("n_amounts"),
            F.avg(amount).alias("mean"),
            (F.var_pop(amount) * F.count(amount)).alias("squares"),
            F.min(amount).alias("min_amount"),
            F.max(amount).alias("max_amount"),
            F.min("date").alias("first_transaction"),
            F.max("date").alias("last_transaction_date"),
            F.count_if(is_premium("plan_type")).alias("n_premium"),
        )
        summaries = self.table.read(commit - 1, only=transactions)
        for partial_summary in (
            batch_summary,
            new_plans.agg(F.count("*").alias("distinct_plans")),
        ):
            summaries = summaries.unionByName(partial_summary, allowMissingColumns=True)
        self.table.upsert(_merge_summaries(summaries), commit)

    def result(self) -> DataFrame:
        stddev = F.expr("if(n_amounts > 1, sqrt(squares / (n_amounts - 1)), 0)")
        return self.table.read().select(
            "customer_id",
            "n_rows",
            "n_amounts",
            snap_to_zero("mean").alias("avg_amount"),
            snap_to_zero(stddev).alias("std_amount"),
            snap_to_zero("min_amount").alias("min_amount"),
            snap_to_zero("max_amount").alias("max_amount"),
            "first_transaction",
            "last_transaction_date",
            F.col("distinct_plans").cast("int"),
            F.expr("n_premium / n_rows AS premium_ratio"),
        )


class WarningSigns(StreamJob):
    """Tracks each customer's spend trend and whether they just downgraded from Premium.

    Only the latest few amounts and plans per customer can affect future results, so only those
    are stored. Late-arriving rows are merged in event-time order.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        settings: FeatureSettings = DEFAULT_SETTINGS,
    ):
        super().__init__(folder)
        self.table = KeyedTable(
            spark, f"{folder}/signs", _WARNING_SIGNS_SCHEMA, ["customer_id"]
        )
        self._settings = settings

    def apply(self, batch: DataFrame, commit: int) -> None:
        transactions = get_dated_rows(batch)
        new_events = transactions.selectExpr(
            "customer_id",
            "date",
            "row_id",
            "stack(2, transaction_amount, NULL, NULL, plan_type) AS (amount, plan)",
        )
        previous_state = self.table.read(commit - 1, only=transactions)
        events = new_events.unionByName(
            previous_state.select("customer_id", F.inline("recent"))
        )

        # Rank events with no amount or plan separately, so customers with only those are retained.
        event_type = (
            F.when(F.isnotnull("amount"), 0).when(F.isnotnull("plan"), 1).otherwise(2)
        )
        latest_events = top_k_per_group(
            events.withColumn("kind", event_type),
            ["customer_id", "kind"],
            [F.desc("date"), F.desc("row_id")],
            max(2, self._settings.long_window),
        ).where("amount IS NOT NULL OR rank <= 2")
        event = F.struct("date", "row_id", "amount", "plan")
        sorted_events = F.sort_array(F.collect_list(event), asc=False)
        customers = latest_events.groupBy("customer_id").agg(
            sorted_events.alias("recent")
        )
        self.table.upsert(self._with_signs(customers), commit)

    def result(self) -> DataFrame:
        return self.table.read().drop("recent")

    def _with_signs(self, customers: DataFrame) -> DataFrame:
        def average_latest_amounts(k: int) -> Column:
            total = sum(F.expr(f"coalesce(get(amounts, {i}), 0)") for i in range(k))
            return F.try_divide(total, F.least(F.size("amounts"), F.lit(k)))

        short_avg = average_latest_amounts(self._settings.short_window)
        long_avg = average_latest_amounts(self._settings.long_window)
        last_plan = F.get("plans", 0)
        previous_plan = F.get("plans", 1)
        return customers.withColumns(
            {
                "amounts": F.array_compact("recent.amount"),
                "plans": F.array_compact("recent.plan"),
            }
        ).withColumns(
            {
                "short_avg": snap_to_zero(short_avg),
                "long_avg": snap_to_zero(long_avg),
                "trend_score": snap_to_zero(short_avg - long_avg),
                "last_plan": last_plan,
                "previous_plan": previous_plan,
                "is_downgraded": downgraded_from_premium(previous_plan, last_plan),
            }
        )


class ActivitySessions(StreamJob):
    """Sessionizes customer activity, closing a session after ``gap_days`` of inactivity.

    ``session_window`` would either need a watermark, which drops late rows, or rewrite every
    session in every batch. Instead, each batch is merged with only the sessions it can affect.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        gap_days: int = DEFAULT_SETTINGS.risk_days,
    ):
        super().__init__(folder)
        keys = ["customer_id", "spell_start"]
        self.table = KeyedTable(
            spark, f"{folder}/spells", _SESSIONS_SCHEMA, keys, marks_replaced=True
        )
        self._quiet_days = gap_days

    def apply(self, batch: DataFrame, commit: int) -> None:
        # Rows in the same gap-sized time bucket always share a session. Pre-aggregating them bounds
        # a customer's partial sessions by date range rather than row count.
        time_bucket = F.floor(
            F.unix_date(F.col("date").cast("date")) / self._quiet_days
        )
        partial_sessions = (
            get_dated_rows(batch)
            .groupBy("customer_id", time_bucket.alias("stretch"))
            .agg(
                F.min("date").alias("spell_start"),
                F.max("date").alias("spell_end"),
                F.count("*").alias("n_rows"),
                sum_or_zero("transaction_amount").alias("total_amount"),
            )
            .drop("stretch")
        )
        affected_sessions = None
        if self.table.next_commit() > 0:
            affected_sessions = materialize(self._within_reach(batch, up_to=commit - 1))
            partial_sessions = partial_sessions.unionByName(affected_sessions)
        self.table.upsert(
            self._join_pieces(partial_sessions), commit, removed=affected_sessions
        )

    def result(self) -> DataFrame:
        """Return all sessions. ``went_quiet`` is relative to the latest date across customers."""
        commit = self.table.next_commit() - 1
        # A replacement session never ends earlier, so superseded versions need no filtering.
        max_session_end = self.table.versions(commit).agg(F.max("spell_end")).scalar()
        return self.table.read(commit).withColumns(
            {
                "total_amount": snap_to_zero("total_amount"),
                "went_quiet": max_session_end - F.col("spell_end")
                >= days(self._quiet_days),
            }
        )

    def _within_reach(self, batch: DataFrame, up_to: int) -> DataFrame:
        gap = days(self._quiet_days)
        # Bucket pruning, join sizing and the join reuse these bounds to avoid rescanning the batch.
        bounds = materialize(
            get_dated_rows(batch)
            .groupBy("customer_id")
            .agg(
                (F.min("date") - gap).alias("after"),
                (F.max("date") + gap).alias("before"),
            )
        )
        sessions = self.table.read(up_to, only=bounds)
        joined = lookup(
            sessions, bounds, "customer_id", spread_by="spell_start", how="inner"
        )
        return joined.where("spell_end > after AND spell_start < before").drop(
            "after", "before"
        )

    def _join_pieces(self, partial_sessions: DataFrame) -> DataFrame:
        window = Window.partitionBy("customer_id").orderBy("spell_start")
        max_prior_end = F.max("spell_end").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_new_session = F.col("spell_start") - max_prior_end >= days(self._quiet_days)
        return (
            partial_sessions.withColumn("opens", is_new_session)
            .withColumn("spell", F.count_if("opens").over(window))
            .groupBy("customer_id", "spell")
            .agg(
                F.min("spell_start").alias("spell_start"),
                F.max("spell_end").alias("spell_end"),
                F.sum("n_rows").alias("n_rows"),
                F.sum("total_amount").alias("total_amount"),
            )
        )


def _merge_summaries(summaries: DataFrame) -> DataFrame:
    """Merge each customer's partial summaries, at most two of which may have amount statistics.

    ``squares`` is the sum of squared deviations from the mean. Two such sums are combined using the
    difference of their means (parallel variance), which avoids catastrophic cancellation.
    """
    n = F.col("n_amounts")
    between_group_ss = (
        (F.max("mean") - F.min("mean")) ** 2
        * F.min(n)
        * F.try_divide(F.max(n), F.sum(n))
    )
    count_columns = ("n_rows", "n_amounts", "distinct_plans", "n_premium")
    return summaries.groupBy("customer_id").agg(
        *[sum_or_zero(name).alias(name) for name in count_columns],
        F.try_divide(F.sum(n * F.col("mean")), F.sum(n)).alias("mean"),
        (F.sum("squares") + between_group_ss).alias("squares"),
        *[F.min(name).alias(name) for name in ("min_amount", "first_transaction")],
        *[F.max(name).alias(name) for name in ("max_amount", "last_transaction_date")],
    )
