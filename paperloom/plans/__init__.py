"""End-to-end batch jobs: each takes DataFrames and directories, runs several operators and writes the results."""
