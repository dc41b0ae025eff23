"""Change sampling: all emergency changes, plus a seeded random sample up to an exact size."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickmark.functions.numbers import safe_divide
from tickmark.functions.text import is_blank
from tickmark.operators.changes.exceptions import (
    DATE_COLUMNS,
    MISSING_APPROVAL,
    build_change_controls,
    is_emergency,
    list_tickets,
    with_typed_dates,
)
from tickmark.operators.sampling import sampling_sort_key, default_sample_size
from tickmark.plans.frames import aggregate_rows
from tickmark.plans.ordering import get_nth_row, add_global_row_number
from tickmark.plans.skew import skew_aware_join
from tickmark.plans.staging import materialize

logger = logging.getLogger(__name__)

# Labels used in the sample and its workpaper.
TARGETED_METHOD = "Targeted — Emergency Change"
RANDOM_METHOD_TEMPLATE = "Random Sample (seed={seed})"
NO_APPROVAL_LABEL = "No ⚠️"
SEE_EXCEPTIONS_LABEL = "⚠️ See Exceptions Sheet"

# Standard normal quantile for a one-sided 95% confidence limit.
Z_95 = 1.645

# Sampling hashes are bucketed by their first three hex digits, giving 4,096 buckets.
_HASH_PREFIX_LENGTH = 3

SampleSize = int | Callable[[int, int], int] | None


@dataclass(frozen=True)
class SamplePlan:
    """Sample sizes and the random sample's hash cutoff, which determine the selected rows."""

    seed: int
    population: int
    planned_size: int
    targeted: int
    random_picks: int
    last_pick: tuple[str, int] | None

    @property
    def selected(self) -> int:
        """The actual sample size, which exceeds `planned_size` if emergency changes alone do."""
        return self.targeted + self.random_picks

    def is_random_pick(self) -> Column:
        """Return a predicate for the randomly sampled rows of the log this plan was built from."""
        if self.last_pick is None:
            return F.lit(False)
        row_hash, (cutoff_hash, cutoff_row_id) = (
            sampling_sort_key("change_id", self.seed),
            self.last_pick,
        )
        sort_key = F.struct(
            row_hash.alias("draw"), F.col("row_id").cast("long").alias("row")
        )
        cutoff = F.struct(
            F.lit(cutoff_hash).alias("draw"),
            F.lit(cutoff_row_id).cast("long").alias("row"),
        )
        return ~is_emergency() & (sort_key <= cutoff)

    def describe(self) -> str:
        """Return a description of the sampling method for the audit file."""
        return (
            f"From a population of {self.population} with a planned size of {self.planned_size}: "
            f"all {self.targeted} emergency changes and {self.random_picks} random picks, "
            f"drawn in digest order with seed {self.seed}."
        )


def validate_sample_size(size: SampleSize) -> None:
    """Raise ValueError if the sample size is negative."""
    if isinstance(size, int) and size < 0:
        raise ValueError(f"the sample size must not be negative, got {size}")


def a_tenth(population: int, targeted: int) -> int:
    """Return 10% of the population, rounded up, as a sample size including emergency changes."""
    return (population + 9) // 10


def plan_sample(log: DataFrame, size: SampleSize = None, seed: int = 42) -> SamplePlan:
    """Compute the sample sizes and the hash cutoff for the random sample.

    `size` is an integer or a function of the population and emergency counts; None or 0 selects
    the standard size. To avoid a global sort, row counts per hash bucket locate the bucket that
    contains the cutoff, and only that bucket is sorted.
    """
    validate_sample_size(size)
    row_hash = F.when(~is_emergency(), sampling_sort_key("change_id", seed))
    hashes = log.select(row_hash.alias("draw"), "row_id")
    bucket_counts = dict(
        hashes.groupBy(F.substring("draw", 1, _HASH_PREFIX_LENGTH)).count().collect()
    )
    population = sum(bucket_counts.values())
    targeted = bucket_counts.pop(None, 0)
    requested_size = (
        size(population, targeted)
        if callable(size)
        else size or default_sample_size(population)
    )
    if requested_size > population:
        logger.warning(
            "a sample of %d was asked for, but the log has %d rows",
            requested_size,
            population,
        )
    planned_size = min(requested_size, population)
    random_size = max(planned_size - targeted, 0)
    cutoff = _find_nth_draw(hashes, bucket_counts, random_size) if random_size else None
    return SamplePlan(seed, population, planned_size, targeted, random_size, cutoff)


def _find_nth_draw(
    hashes: DataFrame, bucket_counts: dict[str, int], n: int
) -> tuple[str, int]:
    for prefix in sorted(bucket_counts):
        if n <= bucket_counts[prefix]:
            break
        n -= bucket_counts[prefix]
    bucket_rows = hashes.filter(F.col("draw").startswith(prefix))
    return tuple(
        get_nth_row(bucket_rows, ["draw", "row_id"], n, out_of=bucket_counts[prefix])
    )


def select_targeted_changes(log: DataFrame) -> DataFrame:
    """Select the emergency changes, which are always included in the sample."""
    return log.filter(is_emergency()).withColumn(
        "selection_method", F.lit(TARGETED_METHOD)
    )


def random_picks(log: DataFrame, plan: SamplePlan) -> DataFrame:
    """Select the randomly sampled tickets. A larger sample is a superset of a smaller one."""
    method = F.lit(RANDOM_METHOD_TEMPLATE.format(seed=plan.seed))
    return log.filter(plan.is_random_pick()).withColumn("selection_method", method)


def draw_sample(log: DataFrame, plan: SamplePlan) -> DataFrame:
    """Select the full sample, adding `selection_method` and a `sample_number` in ticket ID order."""
    method = F.when(is_emergency(), TARGETED_METHOD).otherwise(
        RANDOM_METHOD_TEMPLATE.format(seed=plan.seed)
    )
    # Row numbering scans its input twice, so materialize to avoid hashing the full log twice.
    selected = materialize(log.filter(is_emergency() | plan.is_random_pick()))
    return add_global_row_number(
        selected.withColumn("selection_method", method),
        [F.asc_nulls_last("change_id"), "row_id"],
        "sample_number",
    )


def sample_evidence(sample: DataFrame) -> DataFrame:
    """Select the fields of each sampled ticket to verify against its supporting documents."""
    return list_tickets(sample).select(
        "row_id",
        "sample_number",
        "change_id",
        "selection_method",
        "requested_by",
        "approved_by",
        "implemented_by",
        *DATE_COLUMNS,
        "status",
        "tested",
    )


def build_workpaper(sample: DataFrame, exceptions: DataFrame) -> DataFrame:
    """Prefill the testing workpaper with the exceptions of all tickets with a sampled `change_id`."""
    flagged_changes = exceptions.groupBy("change_id").agg(
        F.bool_or(F.col("finding_type") == MISSING_APPROVAL).alias("lacks_approval")
    )
    approval_status = (
        F.when(F.col("lacks_approval"), NO_APPROVAL_LABEL)
        .when(is_blank("approved_by"), "")
        .otherwise("Yes")
    )

    def blank_columns(*names: str) -> list[Column]:
        return [F.lit("").alias(name) for name in names]

    return skew_aware_join(
        sample, flagged_changes, ["change_id"], match_nulls=True
    ).select(
        "row_id",
        "sample_number",
        "change_id",
        "description",
        "category",
        "is_emergency",
        "selection_method",
        approval_status.alias("approval_documented"),
        *blank_columns("testing_evidence", "sod_verified", "impl_date_matches"),
        F.when(F.isnull("lacks_approval"), "")
        .otherwise(SEE_EXCEPTIONS_LABEL)
        .alias("auditor_notes"),
        *blank_columns("workpaper_conclusion", "auditor_initials", "review_date"),
    )


def evaluate_sample(log: DataFrame, plan: SamplePlan, z: float = Z_95) -> DataFrame:
    """Compare each control's sample deviation rate and Wilson upper limit with the population rate.

    Emergency changes are not randomly selected, so they are excluded from both the sample and the
    population.
    """
    normal_changes = with_typed_dates(log.filter(~is_emergency()))
    is_sampled = F.col("picked")
    control_counts = aggregate_rows(
        normal_changes.withColumn("picked", plan.is_random_pick()),
        (
            {
                "finding_type": control.finding_type,
                "sample_size": F.count_if(is_sampled),
                "deviations": F.count_if(is_sampled & control.broken),
                "population": F.count("*"),
                "exceptions": F.count_if(control.broken),
            }
            for control in build_change_controls()
        ),
    )
    n = F.nullifzero("sample_size")
    rate = safe_divide("deviations", "sample_size")
    margin = z * F.sqrt(rate * (1 - rate) / n + z**2 / 4 / n / n)
    return control_counts.select(
        "finding_type",
        "sample_size",
        "deviations",
        rate.alias("sample_rate"),
        ((rate + z**2 / 2 / n + margin) / (1 + z**2 / n)).alias("upper_limit"),
        "population",
        safe_divide("exceptions", "population").alias("population_rate"),
    )
