"""Table-level operations, each a function from DataFrames to a DataFrame."""
