"""Readers for the input tables and raw files, and writers for job outputs."""
