"""A streaming register of delivered export files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmark.operators.intake.deliveries import (
    DELIVERY_ORDER,
    QuarantineTable,
    is_accepted,
    validate_deliveries,
)
from tickmark.plans.staging import materialize
from tickmark.sources.keyed_table import KeyedTable
from tickmark.streaming.monitor import UpsertingMonitor

_FILE_KEY_COLUMNS = ("dataset", "file_name")


class IntakeMonitor(UpsertingMonitor):
    """Validates deliveries, quarantines rejected ones, and tracks the latest accepted per file."""

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        delivery_fields = "received_at: timestamp_ntz, file_id: bigint"
        schema = f"""dataset string, file_name string, deliveries bigint, refused bigint,
            latest struct<{delivery_fields}, verdict: string>,
            latest_accepted struct<{delivery_fields}, record_count: bigint>"""
        self._register = KeyedTable(
            spark, f"{location}/register", schema, _FILE_KEY_COLUMNS
        )
        self.quarantine = QuarantineTable(spark, f"{location}/quarantine")

    def read(self) -> DataFrame:
        """Return each file's delivery and rejection counts and its latest accepted delivery."""
        return self._register.read().select(
            *_FILE_KEY_COLUMNS,
            "deliveries",
            "refused",
            F.col("latest.verdict").alias("last_verdict"),
            F.col("latest_accepted.file_id").alias("current_file_id"),
            "latest_accepted.record_count",
        )

    def _changes(self, stream_df: DataFrame) -> DataFrame:
        """Return the updated register rows, plus one `refusal` row per rejected delivery."""
        validated_df = validate_deliveries(stream_df)
        delivery_with_count = F.struct(*DELIVERY_ORDER, "record_count")
        refusal_flags = F.when(is_accepted(), F.lit([False])).otherwise(
            F.lit([False, True])
        )
        return (
            validated_df.withColumn("is_refusal", F.explode(refusal_flags))
            .groupBy(
                *_FILE_KEY_COLUMNS,
                F.expr("if(is_refusal, struct(file_id), NULL) AS refused_file"),
            )
            .agg(
                F.count("*").alias("deliveries"),
                F.count_if(~is_accepted()).alias("refused"),
                F.max(F.struct(*DELIVERY_ORDER, "verdict")).alias("latest"),
                F.max(F.when(is_accepted(), delivery_with_count)).alias(
                    "latest_accepted"
                ),
                F.first(
                    F.when(F.col("is_refusal"), F.struct(*validated_df.columns))
                ).alias("refusal"),
            )
        )

    def _commit(self, batch_df: DataFrame, batch_id: int) -> None:
        changes_df = materialize(batch_df)
        self.quarantine.add(
            changes_df.filter("refusal IS NOT NULL").select("refusal.*"), batch_id
        )
        self._register.commit(changes_df.filter("refusal IS NULL"), batch_id)
