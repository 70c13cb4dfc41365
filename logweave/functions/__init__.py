"""Column expressions and the LogEvent wire codec."""
