"""Access history: drift between two exports, and remediation tracking of earlier findings."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmark.functions.text import normalise_columns, all_non_empty, map_literal_values
from tickmark.operators.access.findings import ACCOUNT_KEY
from tickmark.operators.controls import SEVERITIES
from tickmark.period import DateLike, to_calendar_date
from tickmark.plans.frames import union_all
from tickmark.sources.keyed_table import KeyedTable

log = logging.getLogger(__name__)


def drift(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the accounts that were granted, revoked or changed between two exports.

    The exports are unioned and aggregated once instead of joined. The collected sets grow with an
    account's distinct roles and access levels, not with its record count.
    """
    combined = union_all(
        export.select(
            *normalise_columns(*ACCOUNT_KEY, "role", "access_level"),
            F.lit(is_later).alias("is_later"),
        )
        for export, is_later in ((before, False), (after, True))
    )

    def collect_values(column: str, is_later: bool) -> Column:
        return F.sort_array(
            F.collect_set(F.when(F.col("is_later") == is_later, F.col(column)))
        )

    def has_admin(levels_column: str) -> Column:
        return F.array_join(levels_column, " ").contains("admin")

    accounts = (
        combined.filter(all_non_empty(*ACCOUNT_KEY))
        .groupBy(*ACCOUNT_KEY)
        .agg(
            collect_values("role", False).alias("roles_before"),
            collect_values("role", True).alias("roles_after"),
            collect_values("access_level", False).alias("levels_before"),
            collect_values("access_level", True).alias("levels_after"),
        )
    )
    change_type = (
        F.when(F.size("roles_before") == 0, "granted")
        .when(F.size("roles_after") == 0, "revoked")
        .otherwise("changed")
    )
    return accounts.filter(
        "roles_before != roles_after OR levels_before != levels_after"
    ).select(
        *ACCOUNT_KEY,
        change_type.alias("drift"),
        "roles_before",
        "roles_after",
        "levels_before",
        "levels_after",
        (has_admin("levels_after") & ~has_admin("levels_before")).alias("gained_admin"),
    )


class RemediationTracker:
    """A table that tracks the state of each access finding across reviews. Rows are never deleted."""

    _KEYS = (*ACCOUNT_KEY, "finding_type")
    _SCHEMA = """user_id string, system string, finding_type string, tracker_state string,
        severity string, first_seen date, last_seen date, resolved_on date"""

    def __init__(self, spark: SparkSession, location: str):
        self._table = KeyedTable(spark, location, self._SCHEMA, self._KEYS)

    def read(self) -> DataFrame:
        """Return one row per normalised user ID, normalised system and finding type."""
        return self._table.read()

    def merge_review(self, findings: DataFrame, review_date: DateLike) -> None:
        """Upsert a review: insert new findings, mark recurring ones as repeats, resolve absent ones.

        Reviews must be merged in date order. A review dated on or before the latest date in the
        tracker is a no-op.
        """
        review_day = to_calendar_date(review_date)
        tracked = self.read()
        if self._table.next_version():
            watermark = tracked.agg(
                F.max(F.greatest("last_seen", "resolved_on"))
            ).first()[0]
            if watermark and watermark >= review_day:
                log.info(
                    "skipping the review of %s: the tracker is already at %s",
                    review_day,
                    watermark,
                )
                return

        severity_rank = map_literal_values(
            "severity", {level: rank for rank, level in enumerate(SEVERITIES)}
        )
        current_findings = findings.groupBy(
            *normalise_columns(*ACCOUNT_KEY), "finding_type"
        ).agg(
            map_literal_values(F.min(severity_rank), dict(enumerate(SEVERITIES))).alias(
                "severity_now"
            )
        )
        is_present = F.isnotnull("severity_now")
        reviewed_on = F.lit(review_day)
        state = (
            F.when(~is_present, "resolved")
            .when(F.isnull("first_seen"), "new")
            .otherwise("repeat")
        )
        self._table.commit(
            tracked.join(current_findings, list(self._KEYS), "full")
            .filter(is_present | F.isnull("resolved_on"))
            .select(
                *self._KEYS,
                state.alias("tracker_state"),
                F.coalesce("severity_now", "severity").alias("severity"),
                F.coalesce("first_seen", reviewed_on).alias("first_seen"),
                F.when(is_present, reviewed_on)
                .otherwise(F.col("last_seen"))
                .alias("last_seen"),
                F.when(~is_present, reviewed_on).alias("resolved_on"),
            ),
            split=False,
        )
