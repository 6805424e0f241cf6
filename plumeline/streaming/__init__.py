"""Streaming versions of the batch jobs, and the dashboard's live tables.

Every stream expects complete runs in ``run_ts`` order. Given that, its final tables are independent of
micro-batch boundaries and restarts.
"""
