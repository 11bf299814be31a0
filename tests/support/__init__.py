"""Test helpers, synthetic data and independent row-by-row reference implementations of the jobs."""
