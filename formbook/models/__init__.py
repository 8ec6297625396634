"""Training, scoring and evaluation of win prediction models."""
