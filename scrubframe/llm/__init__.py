"""Operators for preparing text corpora, and the jobs that run them."""
