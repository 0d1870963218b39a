"""Scoring models: the baseline churn model, its validation, and alternative models."""
