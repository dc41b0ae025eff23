"""Management summary of findings, with one numbered entry per failed control."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickmark.functions.text import map_literal_values
from tickmark.operators.access.findings import MFA_SENSITIVE, TERMINATED
from tickmark.operators.controls import SEVERITIES

# Compliance framework criteria, looked up by finding type with a fallback to audit area.
CRITERIA_BY_FINDING_TYPE = {
    TERMINATED: ["NIST AC-2", "SOC 2 CC6.2", "COBIT DSS05"],
    MFA_SENSITIVE: ["NIST IA-2", "NIST AC-6", "SOC 2 CC6.1", "SOC 2 CC6.6"],
}
CRITERIA_BY_AREA = {
    "change": ["NIST CM-3", "SOC 2 CC7.1", "COBIT BAI06"],
    "risk": ["NIST RA-5", "NIST SI-2", "COBIT APO12"],
}


def build_numbered_findings(register_df: DataFrame) -> DataFrame:
    """Aggregate a detailed register by finding type, with one example per type.

    Findings are numbered from most to least severe, then by descending exception count.
    """
    severity_rank = F.array_position(F.lit(list(SEVERITIES)), F.col("severity")).alias(
        "gravity"
    )
    sort_keys = (
        severity_rank,
        *_nulls_last_sort_keys("row_id"),
        *_nulls_last_sort_keys("subject"),
    )
    summary_df = register_df.groupBy("audit_area", "finding_type").agg(
        F.count("*").alias("exceptions"),
        F.min(F.struct(*sort_keys, "severity", "detail")).alias("example"),
    )
    # An unpartitioned window is safe because there is at most one row per control.
    rank_window = Window.orderBy(
        "example.gravity", F.desc("exceptions"), "finding_type"
    )
    criteria = F.coalesce(
        map_literal_values(
            "finding_type",
            {key: F.lit(clauses) for key, clauses in CRITERIA_BY_FINDING_TYPE.items()},
        ),
        map_literal_values(
            "audit_area",
            {key: F.lit(clauses) for key, clauses in CRITERIA_BY_AREA.items()},
        ),
        F.array(),
    )
    return summary_df.select(
        F.format_string("F-%03d", F.row_number().over(rank_window)).alias("finding_id"),
        *("audit_area", "finding_type", "example.severity", "exceptions"),
        criteria.alias("criteria"),
        F.col("example.row_id").alias("example_row_id"),
        F.col("example.subject").alias("example_subject"),
        F.col("example.detail").alias("example_detail"),
    )


def appendix(register_df: DataFrame, findings_df: DataFrame) -> DataFrame:
    """Add the `finding_id` to each exception in the register.

    The ID lookup is broadcast because there is at most one finding per control.
    """
    finding_ids_df = findings_df.select("finding_type", "finding_id")
    return register_df.join(F.broadcast(finding_ids_df), "finding_type").select(
        "finding_id", *register_df.columns
    )


def _nulls_last_sort_keys(col_name: str) -> tuple[Column, Column]:
    return F.isnull(col_name).alias(f"lacks_{col_name}"), F.col(col_name)
