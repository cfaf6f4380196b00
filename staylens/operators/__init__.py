"""The jobs, one package per area.

In each package the modules map DataFrames to DataFrames, `queries.py` binds them to the tables of a
data folder, and `sql/` states the exact results a second time in plain SQL for the tests.
"""
