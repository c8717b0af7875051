"""Data products: each function takes DataFrames and returns a DataFrame."""
