"""Summary statistics for the change log."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickmark.functions.dates import seconds_between
from tickmark.functions.numbers import safe_divide
from tickmark.functions.text import normalise_columns
from tickmark.operators.changes.exceptions import (
    is_emergency,
    with_exception_counts,
    with_typed_dates,
)
from tickmark.operators.changes.sample import SamplePlan, validate_sample_size
from tickmark.operators.controls import severity_count_columns
from tickmark.operators.sampling import default_sample_size_column
from tickmark.period import DateLike, to_calendar_date
from tickmark.plans.frames import to_struct_array

# Approximate lead time percentiles have a relative rank error of at most 1 / accuracy.
_PERCENTILE_ACCURACY = 1_000


def summarize_sample_plan(log: DataFrame, size: int | None = None) -> DataFrame:
    """Return planned, targeted, random and total counts for a sample (default: standard size)."""
    validate_sample_size(size)
    planned_size = (
        F.least(F.count("*"), F.lit(size))
        if size
        else default_sample_size_column(F.count("*"))
    )
    targeted = F.count_if(is_emergency())
    return log.agg(
        F.count("*").alias("population"),
        planned_size.alias("planned_size"),
        targeted.alias("targeted"),
        F.greatest(planned_size - targeted, F.lit(0)).alias("random_picks"),
        F.greatest(planned_size, targeted).alias("selected"),
    )


def build_audit_summary(
    plan: SamplePlan, exceptions: DataFrame, run_date: DateLike
) -> DataFrame:
    """Return one row with the sample plan and the exception counts for the full population."""

    def long_literals(**values: int) -> list[Column]:
        return [F.lit(value).cast("long").alias(name) for name, value in values.items()]

    return exceptions.agg(
        F.lit(to_calendar_date(run_date)).alias("run_date"),
        *long_literals(
            population=plan.population,
            emergency_changes=plan.targeted,
            normal_changes=plan.population - plan.targeted,
            planned_size=plan.planned_size,
            targeted=plan.targeted,
            random_picks=plan.random_picks,
            selected=plan.selected,
        ),
        F.count("*").alias("exceptions"),
        *severity_count_columns(),
        F.lit(plan.describe()).alias("sampling_method"),
    ).drop("low")


def compute_monthly_trend(log: DataFrame) -> DataFrame:
    """Count tickets and exceptions by request month and category, with the prior month's rate."""
    is_flagged = F.col("exceptions") > 0
    monthly_stats = (
        with_exception_counts(log)
        .withColumn("request_month", F.trunc("request_date", "month"))
        .groupBy("request_month", *normalise_columns("category"))
        .agg(
            F.count("*").alias("changes"),
            F.count_if(is_emergency()).alias("emergencies"),
            F.count_if(is_flagged).alias("flagged_changes"),
            F.sum("exceptions").alias("exceptions"),
        )
        .withColumn("flagged_rate", safe_divide("flagged_changes", "changes"))
    )
    # Each category has one row per month, so window partitions stay small at any ticket volume.
    category_window = Window.partitionBy("category").orderBy("request_month")
    previous_month = F.add_months("request_month", -1)
    is_consecutive = F.lag("request_month").over(category_window) == previous_month
    return monthly_stats.withColumn(
        "previous_rate",
        F.when(is_consecutive, F.lag("flagged_rate").over(category_window)),
    )


def estimate_lead_times(log: DataFrame) -> DataFrame:
    """Estimate approval and implementation lead time percentiles by system and emergency flag."""
    stage_durations = to_struct_array(
        {"stage": stage, "seconds": seconds_between(start_col, f"{stage}_date")}
        for start_col, stage in (
            ("request_date", "approval"),
            ("approval_date", "implementation"),
        )
    )
    percentiles = (10, 50, 90)
    estimates = F.percentile_approx(
        "seconds", [p / 100 for p in percentiles], _PERCENTILE_ACCURACY
    )
    return (
        with_typed_dates(log)
        .select(
            *normalise_columns("system"),
            is_emergency().alias("emergency"),
            F.inline(stage_durations),
        )
        .filter(F.col("seconds") >= 0)
        .groupBy("system", "emergency", "stage")
        .agg(
            F.count("*").alias("changes"),
            *(
                estimates[index].alias(f"p{p}_seconds")
                for index, p in enumerate(percentiles)
            ),
        )
    )
