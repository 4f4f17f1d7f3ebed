"""Runnable jobs: each takes a session and a folder of tables, reads what
it needs and returns its result as a DataFrame."""
