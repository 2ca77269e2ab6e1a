"""Column expressions shared by the jobs (text parsing, units, formatting)."""
