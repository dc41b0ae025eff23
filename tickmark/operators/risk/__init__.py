"""Risk register analytics: inherent and residual risk scoring, and governance exceptions."""
