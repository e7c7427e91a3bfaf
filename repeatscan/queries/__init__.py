"""Ready-made entry points: each takes a session and a folder of source tables.

They read the tables they need, apply the operators and return the columns that ``docs/queries.md``
lists. Parameters such as the report date are keyword arguments. Beside each module, ``*_sql.py``
states the same results in plain SQL for DuckDB, as an independent definition for the tests.
"""
