"""Column expressions for parsing text, dates and numbers in audit exports.

All use built-in Spark expressions. None raises on malformed input, with or without ANSI mode, and
none depends on the session time zone.
"""
