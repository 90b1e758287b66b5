"""Readers for the input tables and the published file tree."""
