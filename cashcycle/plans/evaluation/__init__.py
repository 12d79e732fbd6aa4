"""Metrics and error analysis for saved holdout predictions."""
