"""Whole jobs: each takes a session and the folder holding the stored tables and returns a DataFrame."""
