"""The 5x5 heat map of inherent risk. Controls do not affect which cell a risk is assigned to."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmark.functions.text import map_literal_values
from tickmark.operators.risk.scoring import (
    AXES,
    LIKELIHOOD_LABELS,
    SCALE,
    priority_order,
    rating,
)
from tickmark.plans.frames import constant_rows, union_all, zero_fill_totals
from tickmark.plans.ordering import add_global_row_number

_CELL_COLUMNS = ("inherent_score", "inherent_rating", "cell_risks")


def heat_map_cell_columns() -> list[Column]:
    """Return a valid risk's cell coordinates: likelihood and impact truncated to integers."""
    return [F.col(axis).cast("int").alias(axis) for axis in AXES]


def build_cell_grid(spark: SparkSession) -> DataFrame:
    """Build a DataFrame of all 25 (likelihood, impact) cells."""
    cells = [(likelihood, impact) for likelihood in SCALE for impact in SCALE]
    return constant_rows(spark, cells, "likelihood int, impact int")


def assign_risks_to_cells(scored_risks: DataFrame) -> DataFrame:
    """Assign each risk a cell and a position within it. Empty cells get one row at position 0.

    A window partitioned by cell would limit parallelism to 25 tasks, so positions are computed by
    subtracting each cell's starting offset from a global row number.
    """
    numbered = add_global_row_number(
        scored_risks.select(
            *heat_map_cell_columns(), "residual_score", "row_id", "risk_id"
        ),
        [*AXES, *priority_order()],
        "serial",
    )
    counts = numbered.groupBy(*AXES).agg(
        F.count("*").alias("cell_risks"), (F.min("serial") - 1).alias("earlier")
    )
    # Collect to the driver: the result has at most one row per cell and is used twice.
    collected_counts = constant_rows(
        scored_risks.sparkSession, counts.collect(), counts.schema
    )
    score = F.col("likelihood") * F.col("impact")
    cells = zero_fill_totals(
        build_cell_grid(scored_risks.sparkSession), collected_counts
    ).withColumns({"inherent_score": score, "inherent_rating": rating(score)})
    position = F.zeroifnull(F.col("serial") - F.col("earlier"))
    return union_all(
        [
            numbered.join(F.broadcast(cells), list(AXES)),
            cells.filter(F.col("cell_risks") == 0),
        ]
    ).select(
        *AXES, position.alias("cell_position"), *_CELL_COLUMNS, "row_id", "risk_id"
    )


def paginate_cell_risk_ids(
    cell_assignments: DataFrame, page_size: int = 1_000
) -> DataFrame:
    """Collect each cell's risk ids into ordered arrays, one per page. Empty cells get an empty page.

    Pagination keeps row size bounded as the register grows, without dropping any ids.
    """
    page = F.greatest(F.ceil(F.col("cell_position") / page_size), F.lit(1))
    entry = F.when(F.col("cell_position") > 0, F.struct("cell_position", "risk_id"))
    return cell_assignments.groupBy(*AXES, page.alias("page"), *_CELL_COLUMNS).agg(
        F.sort_array(F.collect_list(entry))["risk_id"].alias("risk_ids")
    )


def build_heat_map_grid(valid_df: DataFrame) -> DataFrame:
    """Pivot risk counts for management reporting: one row per likelihood, one column per impact."""
    counts = (
        valid_df.select(*heat_map_cell_columns())
        .groupBy("likelihood")
        .agg(
            *(
                F.count_if(F.col("impact") == level).alias(f"impact_{level}")
                for level in SCALE
            )
        )
    )
    likelihood = F.col("likelihood")
    grid_rows = constant_rows(
        valid_df.sparkSession, [(level,) for level in SCALE], "likelihood int"
    ).select(
        likelihood,
        (SCALE.stop - likelihood).alias("grid_row"),
        F.concat_ws(
            "-", likelihood, map_literal_values(likelihood, LIKELIHOOD_LABELS)
        ).alias("likelihood_label"),
    )
    ratings = F.array(*(rating(likelihood * level) for level in SCALE))
    return zero_fill_totals(grid_rows, counts).withColumn("ratings", ratings)
