"""Employee, login and employment status lookups based on the HR roster."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickmark.functions.dates import SECONDS_PER_HOUR, timestamp_ntz_literal
from tickmark.functions.text import folded, normalise_columns
from tickmark.period import DateLike
from tickmark.plans.frames import latest_per_key

# Grace period for removing a terminated employee's access.
ACCESS_REMOVAL_HOURS = 24


def employees(roster: DataFrame, *columns: str) -> DataFrame:
    """Return the latest record per normalised `user_id`, including terminated employees.

    The latest record has the highest `record_id`, so a rehire's earlier termination is ignored.
    """
    normalised_df = roster.select(*normalise_columns("user_id"), "record_id", *columns)
    return latest_per_key(
        normalised_df.filter(F.col("user_id") != ""), ["user_id"], ["record_id"]
    )


def resolve_login_owners(roster: DataFrame) -> DataFrame:
    """Map each normalised `login` to its owner's `user_id` and `terminated_at`.

    A reassigned login resolves to the employee with the latest record.
    """
    logins_df = employees(roster, "login_name", "terminated_at").select(
        folded("login_name").alias("login"), "record_id", "user_id", "terminated_at"
    )
    owners_df = latest_per_key(
        logins_df.filter(F.col("login") != ""), ["login"], ["record_id"]
    )
    return owners_df.drop("record_id")


def is_employed(as_of: DateLike) -> Column:
    """Check whether `terminated_at` is null or after `as_of`; a notice period counts as employed."""
    return F.coalesce(
        F.col("terminated_at") > timestamp_ntz_literal(as_of), F.lit(True)
    )


def is_past_removal_deadline(timestamp: Column) -> Column:
    """Check whether `timestamp` is more than `ACCESS_REMOVAL_HOURS` after `terminated_at`."""
    grace_period = F.make_dt_interval(
        secs=F.lit(ACCESS_REMOVAL_HOURS * SECONDS_PER_HOUR)
    )
    return timestamp - F.col("terminated_at") > grace_period
