"""Readers and writers for rating files, input tables, published tables and intermediate results."""
