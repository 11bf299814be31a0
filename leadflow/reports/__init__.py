"""Read-only service health reports. Each report takes DataFrames and returns a DataFrame."""
