"""Column expressions for time arithmetic, strict JSON parsing, baselines and report formatting."""
