"""Engagement-wide analyses across the access, change, risk and receivables audit areas."""
