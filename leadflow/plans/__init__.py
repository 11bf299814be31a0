"""Batch jobs that persist state in tables. Each is safe to rerun after an interruption at any point."""
