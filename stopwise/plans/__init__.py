"""Predefined queries. Each takes a SparkSession and the directory containing the input tables.

Queries that also write files take an optional ``out_dir``, which defaults to a new directory under
the session's shared checkpoint directory. The ``.sql`` file next to each query contains the
equivalent plain SQL.
"""
