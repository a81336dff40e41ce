"""Column expressions for data cleaning, durations, business measures and classifications."""
