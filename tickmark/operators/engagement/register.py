"""Consolidated findings register and per-control audit conclusions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickmark.functions.numbers import safe_divide, sum_or_zero
from tickmark.operators.access import findings as access
from tickmark.operators.changes import exceptions as changes
from tickmark.operators.controls import (
    ALL,
    CRITICAL,
    HIGH,
    SEVERITIES,
    compute_control_results,
)
from tickmark.operators.engagement.exports import AUDIT_AREAS, AuditExports
from tickmark.operators.receivables import exceptions as receivables
from tickmark.operators.receivables.customers import compute_ledger_metrics
from tickmark.operators.risk import exceptions as risks
from tickmark.plans.frames import to_struct_array, constant_rows, union_all


def build_findings_register(exports: AuditExports, *text_cols: str) -> DataFrame:
    """Union the findings from all areas, with the user, ticket, risk or customer as `subject`.

    `text_cols` selects the optional `detail` and `recommendation` columns.
    """
    findings_by_subject_col = {
        "user_id": exports.access_findings,
        "change_id": exports.change_exceptions,
        "risk_id": exports.risk_exceptions,
        "customer": exports.ledger_exceptions,
    }
    return union_all(
        findings_df.select(
            F.lit(area).alias("audit_area"),
            "row_id",
            F.col(subject_col).cast("string").alias("subject"),
            "finding_type",
            "severity",
            *text_cols,
        )
        for area, (subject_col, findings_df) in zip(
            AUDIT_AREAS, findings_by_subject_col.items(), strict=True
        )
    )


def finding_counts(exports: AuditExports) -> DataFrame:
    """Return `findings` subtotals by area, type and severity, scanning each export once."""

    def count_by_type_and_severity(findings_df: DataFrame) -> DataFrame:
        return findings_df.groupBy("finding_type", "severity").agg(
            F.count("*").alias("findings")
        )

    count_dfs = [
        access.count_findings(exports.access_records, exports.as_of, exports.policy),
        count_by_type_and_severity(changes.find_exceptions(exports.change_log)),
        count_by_type_and_severity(
            risks.find_exceptions(exports.scored_risks, exports.as_of)
        ),
        _count_ledger_findings(exports.open_items),
    ]
    return union_all(
        counts_df.select(
            F.lit(area).alias("audit_area"), "finding_type", "severity", "findings"
        )
        for area, counts_df in zip(AUDIT_AREAS, count_dfs, strict=True)
    )


def _count_ledger_findings(items_df: DataFrame) -> DataFrame:
    controls = {
        f"failing_{index}": control
        for index, control in enumerate(receivables.build_item_controls())
    }
    agg_exprs = {name: F.count_if(control.broken) for name, control in controls.items()}
    critical_count = F.col("critically_concentrated")
    row_specs = [
        *(
            (control.finding_type, control.severity, F.col(name))
            for name, control in controls.items()
        ),
        (receivables.CONCENTRATION, CRITICAL, critical_count),
        (receivables.CONCENTRATION, HIGH, F.col("concentrated") - critical_count),
    ]
    row_structs = to_struct_array(
        dict(zip(("finding_type", "severity", "findings"), spec)) for spec in row_specs
    )
    return compute_ledger_metrics(items_df, agg_exprs).select(F.inline(row_structs))


def build_severity_rollup(counts_df: DataFrame) -> DataFrame:
    """Roll up `finding_counts` by severity per finding type, per area and overall.

    Every area gets a subtotal row, even if it has no findings.
    """
    areas_df = constant_rows(
        counts_df.sparkSession, [(area,) for area in AUDIT_AREAS], "audit_area string"
    )
    severity_sums = (
        sum_or_zero(F.when(F.col("severity") == level, F.col("findings"))).alias(
            level.lower()
        )
        for level in SEVERITIES
    )
    return (
        union_all([counts_df, areas_df])
        .rollup("audit_area", "finding_type")
        .agg(
            F.grouping_id().alias("level"),
            *severity_sums,
            sum_or_zero("findings").alias("total"),
        )
        .filter((F.col("level") > 0) | (F.col("total") > 0))
        .drop("level")
        .fillna(ALL)
    )


def compute_deviation_rates(exports: AuditExports) -> DataFrame:
    """Compute each control's population size, exception count, deviation rate and conclusion.

    Both counts come from a single pass over each population, without building finding rows.
    """
    access_df = exports.access_records
    as_of = exports.as_of
    accounts_df = access_df.groupBy(*access.ACCOUNT_KEY).agg(
        F.count("*").alias("record_count")
    )
    entitlement_controls = access.entitlement_controls(exports.policy)
    aged_risks_df = risks.with_mitigation_age(exports.scored_risks, as_of)
    populations = [
        ("access", access.with_login_recency(access_df, as_of), entitlement_controls),
        ("access", accounts_df, [access.duplicate_control()]),
        (
            "change",
            changes.with_typed_dates(exports.change_log),
            changes.build_change_controls(),
        ),
        ("risk", aged_risks_df, risks.build_governance_controls()),
    ]
    results = [
        (area, compute_control_results(df, controls))
        for area, df, controls in populations
    ]
    return union_all(
        result_df.select(F.lit(area).alias("audit_area"), "*")
        for area, result_df in [
            *results,
            ("receivables", _compute_ledger_control_results(exports.open_items)),
        ]
    ).withColumns(
        {
            "deviation_rate": safe_divide("exceptions", "population"),
            "conclusion": _conclusion_column("population", "exceptions"),
        }
    )


def _compute_ledger_control_results(items_df: DataFrame) -> DataFrame:
    """Compute results for the item controls and the concentration control in one ledger scan."""
    controls = {
        f"failing_{index}": control
        for index, control in enumerate(receivables.build_item_controls())
    }
    agg_exprs = {name: F.count_if(control.broken) for name, control in controls.items()}
    row_specs = [
        (control.finding_type, "invoice_count", name)
        for name, control in controls.items()
    ]
    row_specs.append((receivables.CONCENTRATION, "customers", "concentrated"))
    row_structs = to_struct_array(
        {
            "finding_type": finding_type,
            "population": F.col(population_col),
            "exceptions": F.col(exceptions_col),
        }
        for finding_type, population_col, exceptions_col in row_specs
    )
    return compute_ledger_metrics(items_df, agg_exprs).select(F.inline(row_structs))


def build_area_conclusions(rates_df: DataFrame) -> DataFrame:
    """Count tested, effective and failed controls per area and overall, and add a conclusion."""
    return (
        rates_df.rollup("audit_area")
        .agg(
            F.count("*").alias("controls"),
            F.count_if(F.col("population") > 0).alias("tested"),
            F.count_if(F.col("deviation_rate") == 0).alias("effective"),
            F.count_if(F.col("exceptions") > 0).alias("with_exceptions"),
        )
        .fillna(ALL)
        .withColumn("conclusion", _conclusion_column("tested", "with_exceptions"))
    )


def _conclusion_column(tested_col: str, failed_col: str) -> Column:
    return (
        F.when(F.col(tested_col) == 0, "Not tested")
        .when(F.col(failed_col) == 0, "Effective")
        .otherwise("Exception noted")
    )
