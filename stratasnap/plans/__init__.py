"""Whole jobs: each reads the tables under a root folder and returns a DataFrame."""
