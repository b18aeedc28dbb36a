"""Column-expression helpers: calendar, text, numbers and the normal distribution."""
