"""Reports and flattening operators: plain functions from DataFrames to a DataFrame."""
