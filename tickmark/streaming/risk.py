"""Streaming heat map built from the latest assessment of each risk."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmark.functions.text import trim_to_null
from tickmark.operators.risk.heat_map import build_cell_grid, heat_map_cell_columns
from tickmark.operators.risk.scoring import AXES, is_high_or_critical, score_risks
from tickmark.plans.frames import zero_fill_totals
from tickmark.sources.keyed_table import KeyedTable
from tickmark.streaming.monitor import UpsertingMonitor, to_signed_changelog, signed_sum


class HeatMapMonitor(UpsertingMonitor):
    """Maintains per-cell totals, moving a risk to its new cell when a later assessment arrives."""

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        schema = """likelihood int, impact int, risks bigint, high_or_critical bigint,
            residual_total decimal(20,1)"""
        self._cells = KeyedTable(spark, f"{location}/heat_map", schema, AXES)

    def read(self) -> DataFrame:
        """Return the risk counts and total residual score for each of the 25 cells."""
        return zero_fill_totals(build_cell_grid(self.spark), self._cells.read())

    def _changes(self, stream_df: DataFrame) -> DataFrame:
        measures = {
            "risks": F.lit(1),
            "high_or_critical": is_high_or_critical().cast("int"),
            "residual_total": F.col("residual_score").cast("decimal(3,1)"),
        }
        measure_cols = (measure.alias(name) for name, measure in measures.items())
        latest_df = (
            score_risks(stream_df)
            .groupBy(trim_to_null("risk_id").alias("risk_id"))
            .agg(
                F.max(
                    F.struct("row_id", *heat_map_cell_columns(), *measure_cols)
                ).alias("latest")
            )
            .dropna(subset="risk_id")
        )
        agg_exprs = (signed_sum(F.col(name)).alias(name) for name in measures)
        changelog_df = to_signed_changelog(latest_df, ["risk_id"]).select(
            "latest.*", "sign"
        )
        return changelog_df.groupBy(*AXES).agg(*agg_exprs)

    def _commit(self, batch_df: DataFrame, batch_id: int) -> None:
        self._cells.commit(batch_df, batch_id)
