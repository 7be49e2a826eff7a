"""Runnable jobs: each reads its tables from ``data_dir``, applies operators and returns a result.

Jobs that persist tables take an ``out_dir``. Without one, they write to temporary storage that lasts
as long as the Spark application. The ``*_sql`` modules provide equivalent DuckDB SQL queries.
"""
