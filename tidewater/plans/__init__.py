"""Jobs over the stored tables: each takes ``(spark, data_dir, ...)`` and returns a DataFrame.

``data_dir`` is the folder holding one ``<table>.parquet`` per table. SQL files
in ``plans/sql`` state, in plain DuckDB-compatible SQL, what a job returns;
the tests compare each job with its SQL.
"""

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def load_sql(name: str) -> str:
    """The SQL text that states what job ``name`` returns."""
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()
