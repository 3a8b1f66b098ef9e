"""Subscription tiers. Plan names are matched exactly; any other string is a distinct plan."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from holdfast.functions.numeric import as_column

PREMIUM = "Premium"
STANDARD = "Standard"
BASIC = "Basic"
TIERS = (PREMIUM, STANDARD, BASIC)


def is_premium(plan: Column | str) -> Column:
    """Check whether the plan is Premium. Null-safe: a null plan returns false."""
    return as_column(plan).eqNullSafe(PREMIUM)


def downgraded_from_premium(previous: Column | str, current: Column | str) -> Column:
    """Return 1 if the plan changed from Premium to another plan or null, otherwise 0."""
    return (is_premium(previous) & ~is_premium(current)).cast("int")


def upgraded_to_premium(previous: Column | str, current: Column | str) -> Column:
    """Return 1 if the plan changed to Premium from another plan or null, otherwise 0."""
    return (~is_premium(previous) & is_premium(current)).cast("int")


def plan_group(plan: Column | str) -> Column:
    """Return the plan's tier, or ``Other`` for an unknown or null plan."""
    plan_name = as_column(plan)
    return F.when(plan_name.isin(*TIERS), plan_name).otherwise("Other")
