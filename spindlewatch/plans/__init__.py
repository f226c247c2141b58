"""End-to-end batch jobs and reports. Inputs are DataFrames, and paths are passed as arguments."""
