"""Streaming monitors for the sign-in log. Redelivered events are deduplicated."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickmark.functions.dates import SECONDS_PER_HOUR, seconds_between
from tickmark.functions.numbers import safe_divide
from tickmark.functions.text import folded, normalise_columns
from tickmark.operators.access.findings import ACCOUNT_KEY, days_since
from tickmark.operators.access.policy import STANDARD_POLICY, AccessPolicy
from tickmark.operators.access.sign_ins import filter_successful_sign_ins, is_successful
from tickmark.operators.roster import employees, is_past_removal_deadline
from tickmark.period import DateLike
from tickmark.plans.skew import skew_aware_join
from tickmark.plans.staging import materialize
from tickmark.sources.keyed_table import KeyedTable
from tickmark.streaming.monitor import UpsertingMonitor, deduplicate_stream


class DormancyMonitor(UpsertingMonitor):
    """Tracks the sign-in count and latest sign-in time for each account.

    Idle days are computed at read time, since an account becomes dormant without any new event.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        as_of: DateLike,
        policy: AccessPolicy = STANDARD_POLICY,
    ):
        super().__init__(spark, location)
        self.as_of = as_of
        self.policy = policy
        schema = (
            "user_id string, system string, sign_ins bigint, last_login timestamp_ntz"
        )
        self._accounts = KeyedTable(spark, f"{location}/accounts", schema, ACCOUNT_KEY)

    def read(self) -> DataFrame:
        """Return every account that has signed in, and whether it is dormant at `as_of`."""
        idle_days = days_since("last_login", self.as_of)
        return self._accounts.read().withColumns(
            {
                "days_since_login": idle_days,
                "is_dormant": idle_days > self.policy.dormancy_days,
            }
        )

    def _changes(self, stream_df: DataFrame) -> DataFrame:
        return (
            deduplicate_stream(filter_successful_sign_ins(stream_df), "event_id")
            .groupBy(*ACCOUNT_KEY)
            .agg(
                F.count("*").alias("sign_ins"), F.max("event_time").alias("last_login")
            )
        )

    def _commit(self, batch_df: DataFrame, batch_id: int) -> None:
        self._accounts.commit(batch_df, batch_id)


class MfaGapMonitor(UpsertingMonitor):
    """Counts sign-ins without MFA per day and system; late events count under their event date."""

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        schema = """event_date date, system string, sign_ins bigint, without_mfa bigint,
            mfa_unknown bigint"""
        self._days = KeyedTable(
            spark, f"{location}/days", schema, ("event_date", "system")
        )

    def read(self) -> DataFrame:
        """Return the counts and the share of sign-ins without MFA, per day and system."""
        return self._days.read().withColumn(
            "gap_rate", safe_divide("without_mfa", "sign_ins")
        )

    def _changes(self, stream_df: DataFrame) -> DataFrame:
        event_date = F.col("event_time").cast("date").alias("event_date")
        columns = ("event_id", event_date, *normalise_columns("system"), "mfa_used")
        return (
            deduplicate_stream(
                stream_df.filter(is_successful()).select(*columns), "event_id"
            )
            .groupBy(*self._days.keys)
            .agg(
                F.count("*").alias("sign_ins"),
                F.count_if(~F.col("mfa_used")).alias("without_mfa"),
                F.count_if(F.isnull("mfa_used")).alias("mfa_unknown"),
            )
        )

    def _commit(self, batch_df: DataFrame, batch_id: int) -> None:
        self._days.commit(batch_df, batch_id)


class LeaverSignInMonitor(UpsertingMonitor):
    """Appends one alert per post-termination sign-in, using a roster snapshot taken at startup.

    The alerts table is the only state. The join runs inside each micro-batch, so a skewed account
    can be spread across tasks in proportion to its share of the batch.
    """

    def __init__(self, spark: SparkSession, location: str, roster_df: DataFrame):
        super().__init__(spark, location)
        self._leavers = self._known_leavers = (
            employees(roster_df, "terminated_at")
            .filter(F.isnotnull("terminated_at"))
            .select(F.col("user_id").alias("employee"), "terminated_at")
        )
        schema = """event_id bigint, user_id string, system string, event_time timestamp_ntz,
            terminated_at timestamp_ntz, hours_after bigint, past_deadline boolean"""
        self._alerts = KeyedTable(spark, f"{location}/alerts", schema, ["event_id"])

    def read(self) -> DataFrame:
        """Return all alerts raised so far."""
        return self._alerts.read()

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Materialize the terminated employees once, then start the streaming query."""
        self._known_leavers = materialize(self._leavers)
        return super().start(stream_df, every)

    def _commit(self, batch_df: DataFrame, batch_id: int) -> None:
        sign_ins_df = batch_df.filter(is_successful()).select(
            "event_id",
            "user_id",
            "system",
            "event_time",
            folded("user_id").alias("employee"),
            # Duplicates of an event differ only by input partition, so include it in the salt.
            F.xxhash64("event_id", F.spark_partition_id()).alias("origin"),
        )
        hours_after = F.floor(
            seconds_between("terminated_at", "event_time") / SECONDS_PER_HOUR
        )
        past_deadline = is_past_removal_deadline(F.col("event_time"))
        alerts_df = (
            skew_aware_join(
                sign_ins_df,
                self._known_leavers,
                ["employee"],
                "inner",
                spread_by="origin",
            )
            .filter(F.col("event_time") > F.col("terminated_at"))
            .drop("origin")
            .distinct()
            .withColumns({"hours_after": hours_after, "past_deadline": past_deadline})
        )
        self._alerts.merge(materialize(alerts_df), version=batch_id)
