"""Attribute sampling for the change controls: sample size calculation and evaluation."""

from bisect import bisect_left, bisect_right
from dataclasses import dataclass
from fractions import Fraction
from math import ceil, comb, floor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickmark.operators.changes.exceptions import is_emergency, with_exception_counts
from tickmark.operators.changes.sample import SamplePlan

Rate = Fraction | float | str


@dataclass(frozen=True)
class AttributeTest:
    """Test parameters: tolerable and expected deviation rates, and the risk of a false pass."""

    tolerable_rate: Rate = "0.05"
    expected_rate: Rate = "0.02"
    sampling_risk: Rate = "0.05"

    def __post_init__(self):
        tolerable, expected, risk = self.rates
        if not (0 <= expected < tolerable < 1 and 0 < risk < 1):
            raise ValueError(
                "rates must lie from 0 to 1, the expected below the tolerable one"
            )

    @property
    def rates(self) -> list[Fraction]:
        """The tolerable rate, expected rate and sampling risk as exact fractions."""
        raw_rates = (self.tolerable_rate, self.expected_rate, self.sampling_risk)
        return [Fraction(str(rate)) for rate in raw_rates]

    def allowed_deviations(self, sample_size: int) -> int:
        """Return the maximum number of deviations for a sample of this size to pass."""
        return floor(sample_size * self.rates[1])

    def picks_needed(self, population: int) -> int:
        """Return the minimum sample size that keeps the risk of a false pass within the limit.

        The risk is the hypergeometric probability that a population deviating at the tolerable
        rate passes. It only decreases across sizes that allow the same number of deviations, so
        it is enough to check the largest size in each such range and binary search the first
        range that qualifies.
        """
        tolerable, expected, risk = self.rates
        population_deviations = ceil(population * tolerable)

        def meets_risk_limit(sample_size: int) -> bool:
            passing_samples = sum(
                comb(population_deviations, k)
                * comb(population - population_deviations, sample_size - k)
                for k in range(self.allowed_deviations(sample_size) + 1)
            )
            return passing_samples <= risk * comb(population, sample_size)

        min_size = 1
        while min_size <= population:
            sizes = range(min_size, min(2 * min_size, population) + 1)
            max_deviations = self.allowed_deviations(min_size)
            sizes = sizes[
                : bisect_right(sizes, max_deviations, key=self.allowed_deviations)
            ]
            if meets_risk_limit(sizes[-1]):
                return sizes[bisect_left(sizes, True, key=meets_risk_limit)]
            min_size = sizes.stop
        return 0

    def describe(self) -> str:
        """Return a description of the test parameters for the audit file."""
        tolerable, expected, risk = (f"{float(rate * 100):g}%" for rate in self.rates)
        return f"Tolerable deviation {tolerable}, expected {expected}, sampling risk {risk}."


def evaluate_attribute_test(
    sample: DataFrame, plan: SamplePlan, test: AttributeTest
) -> DataFrame:
    """Evaluate the randomly sampled tickets and return one row with the plan and conclusion."""
    max_deviations = test.allowed_deviations(plan.random_picks)
    plan_metrics = {
        "targeted": plan.targeted,
        "normal_changes": plan.population - plan.targeted,
        "random_picks": plan.random_picks,
        "allowed_deviations": max_deviations,
        "sample_size": plan.selected,
    }
    deviations = F.count_if(F.col("exceptions") > 0)
    conclusion = (
        F.when(F.count("*") == 0, "Not tested")
        .when(deviations <= max_deviations, "Effective")
        .otherwise("Exception noted")
    )
    return with_exception_counts(sample.filter(~is_emergency())).agg(
        *(
            F.lit(value).cast("long").alias(name)
            for name, value in plan_metrics.items()
        ),
        F.sort_array(F.collect_list("row_id")).alias("random_row_ids"),
        deviations.alias("deviations"),
        conclusion.alias("conclusion"),
        F.lit(f"{test.describe()} {plan.describe()}").alias("sampling_method"),
    )
