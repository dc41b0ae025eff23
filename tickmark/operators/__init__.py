"""Audit analyses, one package per audit area.

In each package, the topic modules are DataFrame-to-DataFrame transformations, `queries` binds them
to the tables in a data directory, and `sql` provides the equivalent DuckDB queries.
"""
