"""Access review policy: dormancy threshold, privileged roles and high-risk systems."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickmark.functions.text import ColumnOrName, as_column, contains_any, folded

# A role is privileged if its name contains any of these substrings.
PRIVILEGED_KEYWORDS = (
    "admin",
    "administrator",
    "superuser",
    "root",
    "privileged",
    "sysadmin",
    "dba",
    "owner",
)
# Systems that raise a finding's severity. Names must match the export exactly.
HIGH_RISK_SYSTEMS = (
    "ERP",
    "Financial System",
    "Payroll",
    "HR System",
    "Active Directory",
)
# Departments in which admin access is expected.
IT_DEPARTMENTS = ("it", "information technology", "cybersecurity", "security")


@dataclass(frozen=True)
class AccessPolicy:
    """Configuration for an access review."""

    dormancy_days: int = 90
    privileged_keywords: tuple[str, ...] = PRIVILEGED_KEYWORDS
    high_risk_systems: tuple[str, ...] = HIGH_RISK_SYSTEMS
    it_departments: tuple[str, ...] = IT_DEPARTMENTS
    null_mfa_is_off: bool = True

    def __post_init__(self):
        if self.dormancy_days < 0:
            raise ValueError(
                f"dormancy_days must not be negative, got {self.dormancy_days}"
            )

    def is_privileged(self, role: ColumnOrName) -> Column:
        """Test a role name for a privileged keyword, so that 'Process Owner' counts."""
        keywords = [
            keyword.lower() for keyword in _clean_names(self.privileged_keywords)
        ]
        return F.coalesce(contains_any(F.lower(role), keywords), F.lit(False))

    def is_high_risk(self, system: ColumnOrName) -> Column:
        """Check whether a system is high-risk by exact name match; null is not high-risk."""
        return F.coalesce(
            as_column(system).isin(_clean_names(self.high_risk_systems)), F.lit(False)
        )

    def is_it_department(self, department: ColumnOrName) -> Column:
        """Check whether a department is an IT department, ignoring case and padding."""
        return folded(department).isin(
            [name.lower() for name in _clean_names(self.it_departments)]
        )


STANDARD_POLICY = AccessPolicy()
# Stricter policy used as the default proposal in the policy impact analysis.
PROPOSED_POLICY = AccessPolicy(
    dormancy_days=60,
    privileged_keywords=(
        "admin",
        "superuser",
        "privileged",
        "dba",
        "Deploy",
        "Approval",
    ),
    high_risk_systems=("ERP", "Financial System", "Payroll", "Active Directory"),
)


def _clean_names(names: tuple[str, ...]) -> list[str]:
    return [name.strip() for name in names if name.strip()]


def is_marked_terminated() -> Column:
    """Check whether an entitlement's own `status` column marks the user as terminated."""
    return folded("status") == "terminated"
