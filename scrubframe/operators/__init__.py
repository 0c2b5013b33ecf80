"""Cleaning and profiling operators.  Each takes and returns a DataFrame."""
