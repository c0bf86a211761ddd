"""Query plans: each function maps marketplace DataFrames to a result DataFrame."""
