"""Data-quality reports. Each returns its results as a DataFrame without modifying any data."""
