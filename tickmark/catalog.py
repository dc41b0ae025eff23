"""Registry of named queries. Each query takes a Spark session and a data directory."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from tickmark.operators.access import queries as access
from tickmark.operators.changes import queries as changes
from tickmark.operators.engagement import queries as engagement
from tickmark.operators.intake import queries as intake
from tickmark.operators.receivables import queries as receivables
from tickmark.operators.risk import queries as risk
from tickmark.reports import queries as reports
from tickmark.streaming import queries as streaming


def discover_queries(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


QUERIES = discover_queries(
    intake, access, changes, risk, receivables, engagement, reports, streaming
)
