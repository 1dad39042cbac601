"""Load source files into the star schema.

`dimensions` and `grades` compute the changes from a delivery, `loaders` writes them, and `full_load`
orchestrates the steps. Each file is accepted or rejected in full before any of its rows are written.
"""
