"""Business reports: pure functions from DataFrames and parameters to a DataFrame."""
