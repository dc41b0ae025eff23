"""Entry points that write reports from the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tickmark.operators.access.policy import PROPOSED_POLICY, AccessPolicy
from tickmark.operators.changes.attributes import AttributeTest, Rate
from tickmark.operators.changes.sample import a_tenth
from tickmark.operators.engagement.exports import read_exports
from tickmark.period import AS_OF, DateLike
from tickmark.reports.changes import RATE_COLUMNS, run_attribute_test
from tickmark.reports.final import run_final_report
from tickmark.sources.tables import read_table
from tickmark.storage import new_shared_subfolder


def change_attribute_test(
    spark: SparkSession,
    data_dir: str,
    tolerable_rate: Rate = AttributeTest.tolerable_rate,
    expected_rate: Rate = AttributeTest.expected_rate,
    sampling_risk: Rate = AttributeTest.sampling_risk,
    seed: int = 7,
    size: int | None = None,
    as_of: DateLike = AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Size and test a change sample, write the workpaper, and return the plan and conclusion."""
    report = run_attribute_test(
        read_table(spark, data_dir, "change_log"),
        output or new_shared_subfolder(spark, "attribute-test"),
        as_of,
        test=AttributeTest(tolerable_rate, expected_rate, sampling_risk),
        seed=seed,
        sample_size=size,
        file_format="parquet",
    )
    return report.read("plan").drop(*RATE_COLUMNS)


def audit_final_report(
    spark: SparkSession,
    data_dir: str,
    as_of: DateLike = AS_OF,
    policy: AccessPolicy = PROPOSED_POLICY,
    seed: int = 7,
    size: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Write the management report and its workpapers, and return the numbered findings."""
    report = run_final_report(
        read_exports(spark, data_dir, as_of, policy),
        output or new_shared_subfolder(spark, "final-report"),
        seed=seed,
        sample_size=size or a_tenth,
        file_format="parquet",
    )
    return report.read("findings")
