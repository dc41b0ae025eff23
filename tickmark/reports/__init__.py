"""End-to-end jobs that read exports and write audit workpapers, one folder per table."""

from tickmark.reports.access import run_access_review
from tickmark.reports.changes import run_attribute_test, run_change_audit
from tickmark.reports.engagement import run_engagement
from tickmark.reports.final import run_final_report
from tickmark.reports.receivables import run_aging_report
from tickmark.reports.report import Report
from tickmark.reports.risk import run_risk_assessment

__all__ = [
    "Report",
    "run_access_review",
    "run_aging_report",
    "run_attribute_test",
    "run_change_audit",
    "run_engagement",
    "run_final_report",
    "run_risk_assessment",
]
