"""Column expressions for text, dates and decimal amounts, using only built-in Spark functions."""
