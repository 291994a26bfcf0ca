"""The shop's jobs as functions from DataFrames to DataFrames."""
