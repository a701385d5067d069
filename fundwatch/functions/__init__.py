"""Column expressions for dates, amounts, prices and codes, made of built-in functions only."""
