"""Column expressions for cleaning text, dates, prices, URLs and display formats."""
