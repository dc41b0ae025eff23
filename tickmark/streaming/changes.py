"""Continuous control testing of change tickets."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tickmark.operators.changes.exceptions import find_exceptions
from tickmark.streaming.monitor import Monitor


class ChangeExceptionMonitor(Monitor):
    """Appends each incoming ticket's exceptions using Spark's exactly-once file sink.

    The query is stateless and requires no shuffle.
    """

    def read(self) -> DataFrame:
        """Return all exceptions found so far."""
        schema = "row_id bigint, change_id string, finding_type string, severity string"
        return self.spark.read.schema(schema).parquet(f"{self.location}/exceptions")

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        exceptions_df = find_exceptions(stream_df).select(
            "row_id", "change_id", "finding_type", "severity"
        )
        return exceptions_df.writeStream.format("parquet").option(
            "path", f"{self.location}/exceptions"
        )
