"""Table operators: functions that take DataFrames and column names and return DataFrames.

Operators that accept ``by`` group by those columns and compute a separate result for each group.
Missing values are skipped per column, and undefined statistics are null.
"""
