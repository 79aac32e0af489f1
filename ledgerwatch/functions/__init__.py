"""Column-level functions: money rounding, exact ratios, time and rule predicates."""
