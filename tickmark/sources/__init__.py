"""Readers for exports and evidence tables, and writers for reports and mutable tables."""
