"""Predefined queries over the tables of a dataset (see ``sources.dataset``).

Each takes ``(spark, data_dir)`` and returns a DataFrame. Any data that a query writes goes to a new directory in
shared storage; call the functions in ``jobs`` and ``streaming`` to choose the output path yourself.

Each query with an exactly defined result has a matching ``..._SQL`` constant: a brute-force reference
implementation in DuckDB SQL that the tests compare it against.
"""
