"""Account activity, MFA and lockout checks using the sign-in log as independent evidence."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickmark.functions.dates import time_column, timestamp_ntz_literal
from tickmark.functions.text import normalise_columns, all_non_empty, says_no
from tickmark.operators.access.findings import ACCOUNT_KEY
from tickmark.operators.access.policy import STANDARD_POLICY, AccessPolicy
from tickmark.operators.access.summaries import user_sketch_agg
from tickmark.period import DateLike
from tickmark.plans.frames import union_all
from tickmark.plans.ordering import add_window_measures, last_non_null, running_total
from tickmark.plans.skew import skew_aware_join
from tickmark.plans.staging import materialize


def is_successful() -> Column:
    """Check whether a sign-in attempt succeeded."""
    return F.col("outcome") == "success"


def filter_successful_sign_ins(events: DataFrame) -> DataFrame:
    """Return successful sign-ins with normalised account keys, dropping rows with empty keys."""
    return (
        events.filter(is_successful())
        .select("event_id", *normalise_columns(*ACCOUNT_KEY), "event_time")
        .filter(all_non_empty(*ACCOUNT_KEY))
    )


def check_last_logins(
    records: DataFrame, events: DataFrame, as_of: DateLike
) -> DataFrame:
    """Compare each account's exported last login with the log, for systems present in the log."""
    logged_systems = (
        events.select("system")
        .distinct()
        .select(*normalise_columns("system"))
        .distinct()
    )
    exported_records = records.select(
        "row_id", *normalise_columns(*ACCOUNT_KEY), "last_login"
    )
    export_dates = (
        skew_aware_join(
            exported_records.filter(all_non_empty(*ACCOUNT_KEY)),
            logged_systems,
            ["system"],
            "semi",
        )
        .groupBy(*ACCOUNT_KEY)
        .agg(
            F.max(time_column(records, "last_login")).cast("date").alias("export_date")
        )
    )
    log_dates = (
        events.filter(
            is_successful() & (F.col("event_time") < timestamp_ntz_literal(as_of))
        )
        .groupBy(*normalise_columns(*ACCOUNT_KEY))
        .agg(F.max("event_time").cast("date").alias("log_date"))
    )
    gap_days = F.datediff("log_date", "export_date").cast("long")
    verdict = (
        F.when(F.isnull("log_date"), "no logged sign-in")
        .when(F.isnull("export_date"), "no export date")
        .when(gap_days == 0, "agrees")
        .when(gap_days > 0, "log later")
        .otherwise("export later")
    )
    return export_dates.join(log_dates, list(ACCOUNT_KEY), "left").withColumns(
        {"verdict": verdict, "gap_days": gap_days}
    )


def check_mfa_claims(
    records: DataFrame, events: DataFrame, as_of: DateLike
) -> DataFrame:
    """List accounts that are exported as MFA-enabled but signed in without MFA.

    The MFA controls rely on the exported flag. Accounts with any record that fails those controls
    are already reported there, so they are excluded here.
    """
    mfa_enabled_accounts = (
        records.groupBy(*normalise_columns(*ACCOUNT_KEY))
        .agg(F.bool_or(says_no("mfa_enabled")).alias("is_reported"))
        .filter(all_non_empty(*ACCOUNT_KEY) & ~F.col("is_reported"))
    )
    is_success_without_mfa = is_successful() & ~F.col("mfa_used")
    sign_ins_without_mfa = (
        events.filter(
            is_success_without_mfa
            & (F.col("event_time") < timestamp_ntz_literal(as_of))
        )
        .groupBy(*normalise_columns(*ACCOUNT_KEY))
        .agg(
            F.count_distinct("event_id").alias("sign_ins_without_mfa"),
            F.min("event_time").alias("first_without_mfa"),
            F.max("event_time").alias("last_without_mfa"),
        )
    )
    return sign_ins_without_mfa.join(mfa_enabled_accounts, list(ACCOUNT_KEY), "semi")


def find_excessive_failure_runs(
    events: DataFrame, allowed_failures: int = 3
) -> DataFrame:
    """List runs of failed sign-ins that exceed the lockout threshold, `allowed_failures`.

    A run is a sequence of consecutive failures for one account. `ended_by` is the next outcome,
    or null if there is none yet. A success after a long run suggests a guessed password.
    """
    is_failure = F.col("outcome") == "failure"
    attempts = materialize(
        events.select(
            "event_id", *normalise_columns(*ACCOUNT_KEY), "event_time", "outcome"
        )
        .filter(all_non_empty(*ACCOUNT_KEY))
        .distinct()
    )
    # Count non-failures in descending time order so a run shares its ID with the event that ends it.
    descending_order = [F.desc("event_time"), F.desc("event_id")]
    failed_at = F.when(is_failure, F.col("event_time"))
    return (
        add_window_measures(
            attempts,
            ACCOUNT_KEY,
            descending_order,
            run=running_total((~is_failure).cast("int")),
        )
        .groupBy(*ACCOUNT_KEY, "run")
        .agg(
            F.min(failed_at).alias("first_failure"),
            F.max(failed_at).alias("last_failure"),
            F.count_if(is_failure).alias("failures"),
            F.max(F.when(~is_failure, F.col("outcome"))).alias("ended_by"),
        )
        .filter(F.col("failures") > allowed_failures)
        .drop("run")
    )


def find_lockout_breaches(
    events: DataFrame, policies: DataFrame, default_limit: int = 3
) -> DataFrame:
    """List failure runs that exceed the system's lockout limit in effect at the start of the run.

    Ties on `effective_from` go to the highest `policy_id`. If no limit was recorded,
    `max_failures` is null and `default_limit` applies. The as-of join forward-fills policies over
    one timeline per system, which avoids joining each run to the full policy history.
    """
    policy_versions = policies.select(
        *normalise_columns("system"),
        F.col("effective_from").alias("at"),
        "policy_id",
        F.struct("max_failures").alias("entry"),
    )
    failure_runs = find_excessive_failure_runs(events, allowed_failures=0)
    timeline = materialize(
        union_all(
            [policy_versions, failure_runs.withColumn("at", F.col("first_failure"))]
        )
    )
    sort_order = ["at", F.asc_nulls_last("policy_id"), "user_id"]
    return (
        add_window_measures(
            timeline, ["system"], sort_order, in_force=last_non_null("entry")
        )
        .select(*failure_runs.columns, "in_force.max_failures")
        .filter(F.col("failures") > F.coalesce("max_failures", F.lit(default_limit)))
    )


def estimate_active_users(
    events: DataFrame, policy: AccessPolicy = STANDARD_POLICY
) -> DataFrame:
    """Estimate each system's active users per day and over the trailing dormancy window.

    The window merges one HyperLogLog sketch per day, so its cost is bounded by the number of days.
    """
    daily_sketches = (
        filter_successful_sign_ins(events)
        .distinct()
        .groupBy("system", F.col("event_time").cast("date").alias("event_date"))
        .agg(F.count("*").alias("sign_ins"), user_sketch_agg().alias("users"))
    )
    trailing_window = (
        Window.partitionBy("system")
        .orderBy(F.unix_date("event_date"))
        .rangeBetween(-policy.dormancy_days, Window.currentRow)
    )
    return daily_sketches.select(
        "system",
        "event_date",
        "sign_ins",
        F.hll_sketch_estimate("users").alias("approx_day_users"),
        F.hll_sketch_estimate(F.hll_union_agg("users").over(trailing_window)).alias(
            "approx_active_users"
        ),
    )
