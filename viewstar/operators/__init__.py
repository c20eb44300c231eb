"""Reports and table jobs: plain functions from DataFrames to DataFrames.

None of them performs I/O or triggers an action; each returns a lazy plan
that Catalyst prunes and pushes down to the parquet scans.
"""
