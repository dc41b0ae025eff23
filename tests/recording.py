"""Helpers for capturing the query plans of a job that runs multiple Spark actions."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql.classic.dataframe import DataFrame


@contextmanager
def recorded_plans() -> Iterator[list[str]]:
    """Record the formatted plan of each DataFrame written, collected or counted in this context."""
    plans = []

    def with_plan_capture(action: Callable) -> Callable:
        def wrapper(df: DataFrame):
            explain = df.sparkSession._jvm.PythonSQLUtils.explainString
            plans.append(explain(df._jdf.queryExecution(), "formatted"))
            return action(df)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            DataFrame, "write", property(with_plan_capture(DataFrame.write.fget))
        )
        patch.setattr(DataFrame, "collect", with_plan_capture(DataFrame.collect))
        patch.setattr(DataFrame, "count", with_plan_capture(DataFrame.count))
        yield plans
