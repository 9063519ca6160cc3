"""Column expressions shared by operators: JSON payloads, dates, words and URLs."""
