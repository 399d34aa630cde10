"""Data quality checks: key constraints, rejected rows, drift between layers and JSON profiling."""
