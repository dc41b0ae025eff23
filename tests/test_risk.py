"""Tests for risk scoring and governance controls, with hand-computed expected results."""

from decimal import ROUND_HALF_EVEN, Decimal
from itertools import product

import pytest

from tests.builders import AS_OF, column, days_ago, build_df, tuples
from tickmark.operators.risk import heat_map, summaries
from tickmark.operators.risk.exceptions import (
    NO_CONTROLS,
    NO_OWNER,
    OVERDUE_MITIGATION,
    STALE_RISK,
    WEAK_CONTROLS,
    find_exceptions,
)
from tickmark.operators.risk.scoring import rank_risks, score_risks


def risk(likelihood, impact, effectiveness="medium", **overrides) -> dict:
    scores = {"likelihood": str(likelihood), "impact": str(impact)}
    return scores | {"control_effectiveness": effectiveness} | overrides


CASES = [
    ({}, {}),
    ({"owner": "\t", "status": "Closed"}, {NO_OWNER: "High"}),
    ({"control_description": None}, {NO_CONTROLS: "High"}),
    (risk(5, 5, "None"), {NO_CONTROLS: "High", WEAK_CONTROLS: "Critical"}),
    (risk(5, 5, ""), {NO_CONTROLS: "High"}),
    (risk(5, 5, "partial"), {}),
    (risk(4, 4, "low"), {WEAK_CONTROLS: "Critical"}),
    (risk(4, 3, "low"), {}),
    (risk(6, 5, "none", owner=None), {}),
    ({"mitigation_due_date": days_ago(0)}, {}),
    ({"mitigation_due_date": days_ago(1)}, {OVERDUE_MITIGATION: "Medium"}),
    ({"mitigation_due_date": days_ago(30)}, {OVERDUE_MITIGATION: "Medium"}),
    ({"mitigation_due_date": days_ago(31)}, {OVERDUE_MITIGATION: "High"}),
    ({"mitigation_due_date": days_ago(90)}, {OVERDUE_MITIGATION: "High"}),
    (
        {"mitigation_due_date": days_ago(91)},
        {OVERDUE_MITIGATION: "Critical", STALE_RISK: "Critical"},
    ),
    (
        {"mitigation_due_date": days_ago(91), "status": None},
        {OVERDUE_MITIGATION: "Critical"},
    ),
    ({"mitigation_due_date": days_ago(91), "status": "Resolved"}, {}),
    ({"mitigation_due_date": "next spring"}, {}),
]


@pytest.fixture
def scored(spark):
    return lambda *rows: score_risks(build_df(spark, "risk_register", rows))


def test_each_control_flags_only_expected_rows(scored):
    findings_df = find_exceptions(scored(*(row for row, _ in CASES)), AS_OF)
    assert tuples(findings_df, "row_id", "finding_type", "severity") == {
        (row_id, *finding)
        for row_id, (_, expected) in enumerate(CASES, 1)
        for finding in expected.items()
    }


def test_residual_scores_match_decimal_arithmetic_for_all_tenths(scored):
    scores = [Decimal(tenths) / 10 for tenths in range(10, 51)]
    residual_factors = {
        "none": "1",
        "low": "0.75",
        "medium": "0.5",
        "high": "0.25",
        "full": "0",
    }
    cases = list(product(scores, scores, residual_factors))
    exact_scores = (
        likelihood * impact * Decimal(residual_factors[level])
        for likelihood, impact, level in cases
    )
    expected = [
        float(score.quantize(Decimal("0.1"), ROUND_HALF_EVEN)) for score in exact_scores
    ]
    assert (
        column(scored(*(risk(*case) for case in cases)), "residual_score") == expected
    )


def test_scores_outside_rating_bands_are_rated_unknown(scored):
    rows = [
        risk(3, 3, "high"),
        risk(3, 3),
        risk(5, 5, "full"),
        risk(5, 4),
        risk(5, 4, "none"),
    ]
    expected = ["Low", "Unknown", "Unknown", "High", "Critical"]
    assert column(scored(*rows), "residual_rating") == expected


def test_fractional_scores_are_valid_but_have_no_label(scored):
    scored_df = scored(
        risk(0, 3), risk(6, 3), risk("often", 3), risk(2.5, 3), risk(" 5.0", 1)
    )
    assert tuples(scored_df, "row_id", "likelihood_label", "impact_label") == {
        (4, None, "Moderate"),
        (5, "Almost Certain", "Negligible"),
    }


def test_rank_breaks_ties_by_ascending_id_with_nulls_last(scored):
    risk_ids = [None, "b", "a", "a"]
    rows = [risk(2, 2, risk_id=risk_id) for risk_id in risk_ids] + [
        risk(5, 5, risk_id="z")
    ]
    assert column(rank_risks(scored(*rows)), "risk_rank") == [5, 4, 2, 3, 1]


def test_heat_map_shows_inherent_risk_in_all_25_cells(scored):
    cells_df = heat_map.assign_risks_to_cells(
        scored(risk(4, 5, "full"), risk(4.5, 5, "low"), risk(4, 5))
    )
    assert cells_df.select("likelihood", "impact").distinct().count() == 25
    assert tuples(cells_df.filter("cell_risks > 0")) == {
        (4, 5, position, 20, "Critical", 3, row_id, f"K00{row_id}")
        for position, row_id in [(1, 2), (2, 3), (3, 1)]
    }
    pages_df = heat_map.paginate_cell_risk_ids(cells_df, page_size=2).filter(
        "cell_risks > 0"
    )
    assert column(pages_df, "risk_ids", order_by="page") == [["K002", "K003"], ["K001"]]


def test_heat_map_grid_truncates_fractional_scores_and_rates_cells(scored):
    rows = [
        risk(4.9, 2.9, "full", status="Closed"),
        risk(4, 2),
        risk(1, 5),
        risk(5.1, 1),
    ]
    assert heat_map.build_heat_map_grid(scored(*rows)).orderBy(
        "grid_row"
    ).collect() == [
        (
            5,
            1,
            "5-Almost Certain",
            0,
            0,
            0,
            0,
            0,
            ["Medium", "High", "High", *["Critical"] * 2],
        ),
        (
            4,
            2,
            "4-Likely",
            0,
            2,
            0,
            0,
            0,
            ["Low", "Medium", "High", "High", "Critical"],
        ),
        (
            3,
            3,
            "3-Possible",
            0,
            0,
            0,
            0,
            0,
            ["Low", "Medium", "Medium", "High", "High"],
        ),
        (2, 4, "2-Unlikely", 0, 0, 0, 0, 0, ["Low", "Low", "Medium", "Medium", "High"]),
        (1, 5, "1-Rare", 0, 0, 0, 0, 1, ["Low", "Low", "Low", "Low", "Medium"]),
    ]


def test_summary_counts_stale_risks_twice_and_rounds_half_to_even(spark):
    rows = [
        risk(1, 1, "none", mitigation_due_date=days_ago(99)),
        risk(1, 1.5, "low"),
        risk(9, 1),
    ]
    register_df = build_df(spark, "risk_register", rows)
    [row] = summaries.summarize_assessment(
        register_df, score_risks(register_df), AS_OF
    ).collect()
    assert (row.total_risks, row.skipped_rows, row.residual_low) == (2, 1, 2)
    assert (row.overdue_risks, row.overdue_findings, row.exceptions) == (1, 2, 3)
    assert (row.avg_inherent, row.avg_residual, row.avg_reduction_pct) == (1.2, 1.0, 12)
