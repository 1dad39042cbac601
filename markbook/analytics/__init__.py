"""Reports over the star schema. Every function takes tables as DataFrames and returns a DataFrame."""
