"""Column expressions and distributed rank, running-total and quantile helpers."""
