"""Incremental jobs over event streams (views, operations, file lines)."""
