"""Report plans: functions from ledger DataFrames to report DataFrames.

Each module also keeps, next to the plan, a DuckDB SQL statement of what the
report returns; the test suite runs both over the same Parquet tables and
compares them.
"""
