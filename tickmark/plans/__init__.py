"""Skew-tolerant DataFrame patterns that stay distributed when the data has hot keys.

This package contains no audit logic. Operators use it in place of plain joins on business keys,
windows over a whole table or group, and loops with growing lineage.
"""
