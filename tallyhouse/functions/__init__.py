"""Column expressions for dates, money, text and JSON, using only built-in Spark functions."""
