"""Whole jobs: compositions of operators that read, write and return tables."""
