"""Customer plan transitions, validity intervals and point-in-time plan lookups."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.tiers import plan_group
from holdfast.operators.history import (
    get_dated_rows,
    build_histories,
    get_customer_rows,
)
from holdfast.operators.lookup import make_semi_join_filter
from holdfast.operators.sequences import Sequences, running_count, running_max
from holdfast.operators.skew import repartition_by_size


def build_transition_matrix(activity: DataFrame) -> DataFrame:
    """Count transitions between imputed plans of consecutive rows, including self-transitions."""
    history = build_histories(get_customer_rows(activity), lookback=1).aggregate(
        tally="plan_type"
    )
    imputed = history.with_columns(
        {"to_plan": F.coalesce("plan_type", "plan_type_mode")}
    )
    transitions = imputed.with_columns(
        {"from_plan": F.lag("to_plan").over(imputed.window)}
    ).rows()
    matrix = (
        transitions.where("from_plan IS NOT NULL")
        .groupBy("from_plan", "to_plan")
        .agg(
            F.count("*").alias("moves"),
            F.count_distinct("customer_id").alias("customers"),
        )
    )
    from_plan_total = F.sum("moves").over(Window.partitionBy("from_plan"))
    return matrix.withColumn("share", F.col("moves") / from_plan_total)


def build_plan_intervals(activity: DataFrame) -> DataFrame:
    """Collapse each customer's consecutive rows on the same plan into validity intervals.

    Rows with a null plan are skipped.
    """
    history = build_histories(
        get_dated_rows(activity).where("plan_type IS NOT NULL"), lookback=1
    )
    is_start = ~F.lag("plan_type").over(history.window).eqNullSafe(F.col("plan_type"))
    numbered = history.with_columns({"opens": is_start}).aggregate(
        overall={"length": F.count("*")},
        running={"spell": running_count(F.col("opens")), "place": running_count()},
    )

    # Also emit each interval's first row as the end of the previous one, to avoid a look-ahead.
    is_end = F.col("ends")
    end_flags = F.expr("explode(if(spell > 1, array(false, true), array(false)))")
    bounds = numbered.rows().where("opens").withColumn("ends", end_flags)
    bounds = bounds.withColumn("spell", F.col("spell") - is_end.cast("int"))
    next_start_row = F.coalesce(
        F.max(F.when(is_end, F.col("place"))), F.max("length") + 1
    )
    return (
        repartition_by_size(bounds, ["customer_id", "spell"], history.n_rows)
        .groupBy("customer_id", "spell")
        .agg(
            F.max(F.when(~is_end, F.col("plan_type"))).alias("plan_type"),
            F.min("date").alias("valid_from"),
            F.max(F.when(is_end, F.col("date"))).alias("valid_to"),
            (next_start_row - F.min("place")).alias("n_rows"),
        )
    )


def with_plan_group_at(
    events: DataFrame, activity: DataFrame, at: str, event_id: str
) -> DataFrame:
    """As-of join each event to its customer's ``plan_group`` at the timestamp in column ``at``.

    Uses the latest activity row with a non-null plan at or before the event, or ``Unknown`` if
    there is none. Both inputs are unioned into one timeline to avoid a many-to-many join.
    """
    has_join_keys = F.col("customer_id").isNotNull() & F.col(at).isNotNull()
    plans = (
        make_semi_join_filter(events, "customer_id", spread_by="row_id")(
            get_dated_rows(activity)
        )
        .where("plan_type IS NOT NULL")
        .select(
            "customer_id",
            F.col("date").alias(at),
            F.col("row_id").alias(event_id),
            plan_group("plan_type").alias("_group"),
        )
    )
    is_event = F.isnull("_group")
    timeline = plans.unionByName(events.where(has_join_keys), allowMissingColumns=True)
    latest_plan = running_max(F.when(~is_event, F.struct(at, event_id, "_group")))
    enriched_events = (
        Sequences.of(timeline, ["customer_id"], [at, is_event, event_id])
        .aggregate(running={"_plan": latest_plan})
        .rows()
        .where(is_event)
        .select(*events.columns, F.col("_plan._group").alias("plan_group"))
    )
    all_events = enriched_events.unionByName(
        events.where(~has_join_keys), allowMissingColumns=True
    )
    return all_events.fillna("Unknown", subset="plan_group")
