"""Aggregations of the scored risk register: overall, by category, by owner and over time."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickmark.functions.numbers import safe_divide, sum_or_zero
from tickmark.functions.text import folded, normalise_columns, trim_to_null
from tickmark.operators.controls import (
    CRITICAL,
    HIGH,
    MEDIUM,
    SEVERITIES,
    count_violations,
)
from tickmark.operators.risk.exceptions import (
    NO_OWNER,
    OVERDUE_MITIGATION,
    STALE_RISK,
    build_governance_controls,
    has_no_effective_control,
    is_active,
    overdue_severity,
    with_mitigation_age,
)
from tickmark.operators.risk.scoring import (
    RATINGS,
    is_high_or_critical,
    priority_order,
    residual_total,
)
from tickmark.operators.roster import is_employed, resolve_login_owners
from tickmark.period import DateLike, to_calendar_date
from tickmark.plans.frames import aggregate_rows, merge_single_row_frames
from tickmark.plans.ordering import add_window_measures, previous_row


def _count_with_rating(rating: str) -> Column:
    return F.count_if(F.col("residual_rating") == rating)


def _rounded_mean(col_name: str, scale: int) -> Column:
    """Compute the mean with decimal arithmetic so that half-even rounding is deterministic."""
    return F.bround(
        F.try_divide(F.sum(F.col(col_name).cast("decimal(16,10)")), F.count("*")), scale
    )


def summarize_assessment(
    register: DataFrame, scored_df: DataFrame, as_of: DateLike
) -> DataFrame:
    """Return a single-row summary of the register and its scored risks.

    A stale risk is also overdue, so `overdue_findings` counts it twice and `overdue_risks` once.
    """
    controls = build_governance_controls()
    violation_counts = {
        control.finding_type: F.count_if(control.broken) for control in controls
    }
    metrics_df = with_mitigation_age(scored_df, as_of).agg(
        F.count("*").alias("total_risks"),
        *(
            _count_with_rating(rating).alias(f"residual_{rating.lower()}")
            for rating in RATINGS
        ),
        F.count_if(has_no_effective_control()).alias("no_controls"),
        violation_counts[NO_OWNER].alias("no_owner"),
        violation_counts[OVERDUE_MITIGATION].alias("overdue_risks"),
        (violation_counts[OVERDUE_MITIGATION] + violation_counts[STALE_RISK]).alias(
            "overdue_findings"
        ),
        sum_or_zero(count_violations(controls)).alias("exceptions"),
        _rounded_mean("inherent_score", 1).cast("double").alias("avg_inherent"),
        _rounded_mean("residual_score", 1).cast("double").alias("avg_residual"),
        _rounded_mean("reduction_pct", 0).cast("int").alias("avg_reduction_pct"),
    )
    return merge_single_row_frames(
        register.agg(F.count("*").alias("all_rows")), metrics_df
    ).select(
        F.lit(to_calendar_date(as_of)).alias("report_date"),
        "total_risks",
        (F.col("all_rows") - F.col("total_risks")).alias("skipped_rows"),
        *metrics_df.columns[1:],
    )


def count_by_rating_and_severity(scored_df: DataFrame, as_of: DateLike) -> DataFrame:
    """Count risks per residual rating and exceptions per severity in a single pass."""
    controls = build_governance_controls()
    risk_rows = [
        {"counted": "risks", "level": rating, "total": _count_with_rating(rating)}
        for rating in RATINGS
    ]
    exception_rows = [
        {
            "counted": "exceptions",
            "level": level,
            "total": sum_or_zero(count_violations(controls, level)),
        }
        for level in SEVERITIES
    ]
    return aggregate_rows(
        with_mitigation_age(scored_df, as_of), risk_rows + exception_rows
    )


def category_profile(scored_df: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each category's mean scores, share of risk mitigated by controls and top N risks."""
    risks_df = scored_df.withColumn("category", folded("category"))
    total_reduction = F.sum(F.col("inherent_score") * F.col("control_factor"))
    metrics_df = risks_df.groupBy("category").agg(
        F.count("*").alias("risks"),
        F.avg("inherent_score").alias("avg_inherent"),
        F.avg("residual_score").alias("avg_residual"),
        safe_divide(total_reduction, F.sum("inherent_score")).alias("reduction_share"),
        F.count_if(is_high_or_critical()).alias("high_or_critical"),
    )
    # Spark applies the top-N limit before the shuffle, so a large category shuffles only a few rows.
    category_rank = F.row_number().over(
        Window.partitionBy("category").orderBy(*priority_order())
    )
    top_risks_df = (
        risks_df.withColumn("place", category_rank)
        .filter(F.col("place") <= top_n)
        .groupBy("category")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "risk_id"))).alias("leaders")
        )
        .select("category", F.col("leaders.risk_id").alias("top_risk_ids"))
    )
    return metrics_df.join(top_risks_df, "category")


def owner_escalation(
    scored_df: DataFrame, roster: DataFrame, as_of: DateLike
) -> DataFrame:
    """Aggregate active risks and overdue mitigations by owner and add their employment status."""
    severity = overdue_severity()
    owner_metrics_df = (
        with_mitigation_age(scored_df.filter(is_active()), as_of)
        .groupBy(*normalise_columns("owner"))
        .agg(
            F.count("*").alias("live_risks"),
            residual_total().alias("residual_total"),
            *(
                F.count_if(severity == level).alias(f"overdue_{level.lower()}")
                for level in (MEDIUM, HIGH, CRITICAL)
            ),
            F.max(F.when(F.col("is_overdue"), F.col("days_overdue"))).alias(
                "max_days_overdue"
            ),
        )
    )
    owner_state = (
        F.when(F.col("owner") == "", "unassigned")
        .when(F.isnull("user_id"), "not on roster")
        .when(is_employed(as_of), "employed")
        .otherwise("terminated")
    )
    employees_df = resolve_login_owners(roster).withColumnRenamed("login", "owner")
    return owner_metrics_df.join(employees_df, "owner", "left").select(
        "owner", owner_state.alias("owner_state"), *owner_metrics_df.columns[1:]
    )


def rating_migration(scored_df: DataFrame) -> DataFrame:
    """Count residual rating transitions between consecutive assessments of the same risk."""
    residual_cols = ("residual_rating", "residual_score")
    assessments_df = scored_df.select(
        trim_to_null("risk_id").alias("risk"), "row_id", *residual_cols
    )
    valid_df = assessments_df.filter(F.isnotnull("risk"))
    score_delta = F.col("residual_score") - F.col("earlier.residual_score")
    transitions_df = (
        add_window_measures(
            valid_df, ["risk"], ["row_id"], earlier=previous_row(*residual_cols)
        )
        .filter(F.isnotnull("earlier"))
        .groupBy(
            F.col("earlier.residual_rating").alias("from_rating"),
            F.col("residual_rating").alias("to_rating"),
        )
        .agg(
            F.count("*").alias("reassessments"),
            F.count_if(score_delta < 0).alias("improved"),
            F.count_if(score_delta > 0).alias("worsened"),
        )
    )
    from_rating_total = F.sum("reassessments").over(Window.partitionBy("from_rating"))
    return transitions_df.withColumn(
        "share", safe_divide("reassessments", from_rating_total)
    )
