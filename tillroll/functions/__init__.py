"""Column expressions for money, dates, labels, words and feed payloads."""
