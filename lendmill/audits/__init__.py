"""Data quality checks for inputs that cause duplicate, missing or mispriced rows in the published tables."""
