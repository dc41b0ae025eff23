"""Full-population audit analytics on Apache Spark.

Tickmark reviews user access, tests change logs, scores risk registers and ages receivables. The
analyses are DataFrame transformations in :mod:`tickmark.operators`;
:mod:`tickmark.reports` runs them on CSV exports and writes workpapers, and
:mod:`tickmark.streaming` updates their results incrementally as records arrive.
"""

__version__ = "0.1.0"
