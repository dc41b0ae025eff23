"""Peer-group anomaly detection for user behaviour that the rule-based controls do not cover."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickmark.functions.dates import timestamp_ntz_literal
from tickmark.functions.text import folded, normalise_columns, all_non_empty
from tickmark.operators.access.peers import with_peer_counts
from tickmark.operators.access.policy import STANDARD_POLICY, AccessPolicy
from tickmark.operators.access.sign_ins import is_successful
from tickmark.operators.roster import employees
from tickmark.period import DateLike
from tickmark.plans.frames import to_struct_array
from tickmark.plans.ordering import add_global_row_number
from tickmark.plans.skew import skew_aware_join
from tickmark.plans.staging import materialize

NOT_ON_ROSTER = "(not on roster)"

SIGNALS = (
    "many_systems",
    "rare_access",
    "privileged_access",
    "many_sign_ins",
    "failed_sign_ins",
    "off_hours_sign_ins",
    "sign_ins_without_mfa",
    "sign_ins_without_entitlement",
)

_WORKING_HOURS = (6, 20)
# Smoothing term added to rate denominators, so that one failure in one sign-in is not 100%.
_BASELINE_SIGN_INS = 5
# Pseudo-count that shrinks department statistics to the global ones, stabilising small departments.
_PRIOR_PEER_COUNT = 5


def rank_anomalies(
    records: DataFrame,
    events: DataFrame,
    roster: DataFrame,
    as_of: DateLike,
    policy: AccessPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Rank every user with an entitlement or a sign-in by descending anomaly score.

    Each signal is a z-score relative to the user's HR department, floored at 0. `anomaly_score` is
    the L2 norm of the signals and `main_signal` names the largest, which tells an auditor where to
    start. Accounts missing from the HR roster form their own peer group.
    """
    departments = materialize(
        employees(roster, "department").select(
            "user_id", *normalise_columns("department")
        )
    )
    grants = materialize(_grants_with_departments(records, departments, policy))
    user_signals = materialize(
        _compute_entitlement_signals(grants)
        .join(_compute_sign_in_signals(events, grants, as_of), "user_id", "full")
        .join(departments, "user_id", "left")
        .fillna({"department": NOT_ON_ROSTER})
        .fillna(0)
    )
    z_scores = _compute_peer_z_scores(user_signals)
    score = F.round(
        F.sqrt(reduce(operator.add, (F.pow(name, 2) for name in SIGNALS))), 4
    )
    top_signal = F.array_max(
        to_struct_array({"size": F.col(name), "name": name} for name in SIGNALS)
    )
    scored = z_scores.withColumns(
        {"anomaly_score": score, "main_signal": F.when(score > 0, top_signal["name"])}
    )
    return add_global_row_number(
        scored, [F.desc("anomaly_score"), "user_id"], "anomaly_rank"
    ).select(
        "anomaly_rank",
        "user_id",
        "department",
        "anomaly_score",
        "main_signal",
        "systems",
        "sign_ins",
        *SIGNALS,
    )


def _grants_with_departments(
    records: DataFrame, departments: DataFrame, policy: AccessPolicy
) -> DataFrame:
    is_elevated = policy.is_privileged("role") | folded("access_level").contains(
        "admin"
    )
    grants = (
        records.groupBy(*normalise_columns("user_id", "system", "access_level"))
        .agg(
            F.bool_or(is_elevated).alias("is_elevated"), F.min("row_id").alias("row_id")
        )
        .filter(all_non_empty("user_id"))
    )
    return skew_aware_join(grants, departments, ["user_id"]).fillna(
        {"department": NOT_ON_ROSTER}
    )


def _compute_entitlement_signals(grants: DataFrame) -> DataFrame:
    system_count = F.count_distinct("system")
    return (
        with_peer_counts(grants)
        .groupBy("user_id")
        .agg(
            system_count.alias("systems"),
            F.sqrt(system_count).alias("many_systems"),
            F.max(F.log(F.col("department_users") / F.col("holders"))).alias(
                "rare_access"
            ),
            F.sqrt(F.count_if("is_elevated")).alias("privileged_access"),
        )
    )


def _compute_sign_in_signals(
    events: DataFrame, grants: DataFrame, as_of: DateLike
) -> DataFrame:
    is_working_time = F.hour("event_time").between(*_WORKING_HOURS) & (
        F.weekday("event_time") < 5
    )
    conditions = {
        "failed_sign_ins": ~is_successful(),
        "off_hours_sign_ins": ~is_working_time,
        "sign_ins_without_mfa": is_successful() & ~F.col("mfa_used"),
    }
    accounts = (
        events.filter(F.col("event_time") < timestamp_ntz_literal(as_of))
        .select("event_id", "user_id", "system", "event_time", "outcome", "mfa_used")
        .distinct()
        .groupBy(*normalise_columns("user_id", "system"))
        .agg(
            F.count("*").alias("sign_ins"),
            F.count_if(is_successful()).alias("successes"),
            *(
                F.count_if(condition).alias(name)
                for name, condition in conditions.items()
            ),
        )
        .filter(all_non_empty("user_id"))
    )
    entitled = grants.select(
        "user_id", "system", F.lit(True).alias("is_entitled")
    ).distinct()
    unentitled_successes = F.when(F.col("is_entitled"), 0).otherwise(F.col("successes"))
    total_sign_ins = F.sum("sign_ins")

    def smoothed_rate(count: Column | str) -> Column:
        return F.sum(count) / (total_sign_ins + _BASELINE_SIGN_INS)

    return (
        accounts.join(entitled, ["user_id", "system"], "left")
        .groupBy("user_id")
        .agg(
            total_sign_ins.alias("sign_ins"),
            F.sqrt(total_sign_ins).alias("many_sign_ins"),
            *(smoothed_rate(name).alias(name) for name in conditions),
            smoothed_rate(unentitled_successes).alias("sign_ins_without_entitlement"),
        )
    )


def _compute_peer_z_scores(user_signals: DataFrame) -> DataFrame:
    moments = {
        f"{name}_{power}": F.pow(name, power) for name in SIGNALS for power in (1, 2)
    }
    global_moments = user_signals.agg(
        *(F.avg(term).alias(name) for name, term in moments.items())
    ).first()
    smoothed_count = F.count("*") + _PRIOR_PEER_COUNT
    department_moments = user_signals.groupBy("department").agg(
        *(
            (
                (F.sum(term) + _PRIOR_PEER_COUNT * (global_moments[name] or 0.0))
                / smoothed_count
            ).alias(name)
            for name, term in moments.items()
        )
    )

    def clipped_z_score(name: str) -> Column:
        mean = F.col(f"{name}_1")
        variance = F.col(f"{name}_2") - mean * mean
        # Floating-point error can leave a tiny variance even when all peers have the same value.
        z_score = F.when(variance > 1e-9, (F.col(name) - mean) / F.sqrt(variance))
        return F.round(F.greatest(z_score, F.lit(0.0)), 4)

    return (
        skew_aware_join(
            user_signals,
            department_moments,
            ["department"],
            "inner",
            spread_by="user_id",
        )
        .withColumns({name: clipped_z_score(name) for name in SIGNALS})
        .drop(*moments)
    )
