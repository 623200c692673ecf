"""Column expressions: text, numbers, times, JSON and addresses."""
