"""Probability-of-default models: fitting, scoring and validation."""
