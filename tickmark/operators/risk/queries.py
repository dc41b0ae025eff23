"""Risk query entry points that read their input tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tickmark.operators.risk import categories, exceptions, heat_map, scoring, summaries
from tickmark.period import AS_OF, DateLike
from tickmark.sources.tables import read_table


def _register(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "risk_register")


def _load_scored_risks(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.score_risks(_register(spark, data_dir))


def _find_exceptions_by_type(
    spark: SparkSession, data_dir: str, as_of: DateLike, finding_type: str
) -> DataFrame:
    return exceptions.find_exceptions(
        _load_scored_risks(spark, data_dir), as_of, [finding_type]
    )


def risk_valid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the assessed population: rows with a valid likelihood and impact."""
    return scoring.valid_risks(_register(spark, data_dir))


def risk_inherent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each risk's inherent score and rating, before controls."""
    return _load_scored_risks(spark, data_dir).select(
        "row_id", "risk_id", "likelihood", "impact", "inherent_score", "inherent_rating"
    )


def risk_residual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each risk's residual score and rating, after controls."""
    return _load_scored_risks(spark, data_dir).select(
        "row_id",
        "risk_id",
        "control_factor",
        "reduction_pct",
        "residual_score",
        "residual_rating",
    )


def risk_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each risk's likelihood and impact labels. Non-integer values have no label."""
    return _load_scored_risks(spark, data_dir).select(
        "row_id", "risk_id", "likelihood", "likelihood_label", "impact", "impact_label"
    )


def risk_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank risks by priority, dropping the long text columns first to avoid shuffling them."""
    scores = _load_scored_risks(spark, data_dir).select(
        "row_id", "risk_id", "residual_score"
    )
    return scoring.rank_risks(scores)


def risk_scored_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full register with scores, ratings and rank."""
    return scoring.format_register(
        scoring.rank_risks(_load_scored_risks(spark, data_dir))
    )


def risk_mitigation_age(
    spark: SparkSession, data_dir: str, as_of: DateLike = AS_OF
) -> DataFrame:
    """Return the days each risk's mitigation is overdue, negative if it is not yet due."""
    return exceptions.with_mitigation_age(
        _load_scored_risks(spark, data_dir), as_of
    ).select("row_id", "risk_id", "status", "days_overdue", "is_overdue")


def risk_no_owner(
    spark: SparkSession, data_dir: str, as_of: DateLike = AS_OF
) -> DataFrame:
    """Return ownership control exceptions: risks with no assigned owner."""
    return _find_exceptions_by_type(spark, data_dir, as_of, exceptions.NO_OWNER)


def risk_no_controls(
    spark: SparkSession, data_dir: str, as_of: DateLike = AS_OF
) -> DataFrame:
    """Return coverage control exceptions: risks without a documented, effective control."""
    return _find_exceptions_by_type(spark, data_dir, as_of, exceptions.NO_CONTROLS)


def risk_overdue(
    spark: SparkSession, data_dir: str, as_of: DateLike = AS_OF
) -> DataFrame:
    """Return deadline control exceptions: active risks with an overdue mitigation."""
    return _find_exceptions_by_type(
        spark, data_dir, as_of, exceptions.OVERDUE_MITIGATION
    )


def risk_weak_controls(
    spark: SparkSession, data_dir: str, as_of: DateLike = AS_OF
) -> DataFrame:
    """Return adequacy control exceptions: high residual risks with weak controls."""
    return _find_exceptions_by_type(spark, data_dir, as_of, exceptions.WEAK_CONTROLS)


def risk_stale(
    spark: SparkSession, data_dir: str, as_of: DateLike = AS_OF
) -> DataFrame:
    """Return escalation control exceptions: open risks more than 90 days overdue."""
    return _find_exceptions_by_type(spark, data_dir, as_of, exceptions.STALE_RISK)


def risk_exceptions(
    spark: SparkSession, data_dir: str, as_of: DateLike = AS_OF
) -> DataFrame:
    """Return exceptions for all five governance controls, with details and recommendations."""
    return exceptions.find_exceptions(_load_scored_risks(spark, data_dir), as_of)


def risk_heat_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each risk's heat map cell and its position within that cell."""
    return heat_map.assign_risks_to_cells(_load_scored_risks(spark, data_dir))


def risk_heat_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the risk ids in each of the 25 heat map cells, paginated at 1,000 ids per row."""
    return heat_map.paginate_cell_risk_ids(risk_heat_map(spark, data_dir))


def risk_heat_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return risk counts as a 5x5 grid of likelihood by impact."""
    return heat_map.build_heat_map_grid(risk_valid_rows(spark, data_dir))


def risk_summary(
    spark: SparkSession, data_dir: str, as_of: DateLike = AS_OF
) -> DataFrame:
    """Return a single-row summary of the register: ratings, governance gaps and mean scores."""
    register = _register(spark, data_dir)
    return summaries.summarize_assessment(
        register, scoring.score_risks(register), as_of
    )


def risk_severity_counts(
    spark: SparkSession, data_dir: str, as_of: DateLike = AS_OF
) -> DataFrame:
    """Count risks by residual rating and exceptions by severity."""
    return summaries.count_by_rating_and_severity(
        _load_scored_risks(spark, data_dir), as_of
    )


def risk_category_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each category's risk scores, control effectiveness and top three risks."""
    return summaries.category_profile(_load_scored_risks(spark, data_dir))


def risk_owner_escalation(
    spark: SparkSession, data_dir: str, as_of: DateLike = AS_OF
) -> DataFrame:
    """Identify owners with overdue mitigations and owners whose risks need reassignment."""
    roster = read_table(spark, data_dir, "hr_roster")
    return summaries.owner_escalation(
        _load_scored_risks(spark, data_dir), roster, as_of
    )


def risk_rating_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize transitions between residual ratings on reassessment."""
    return summaries.rating_migration(_load_scored_risks(spark, data_dir))


def risk_category_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for each risk from its description."""
    return categories.suggest_categories(_register(spark, data_dir))
