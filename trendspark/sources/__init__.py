"""Readers for input tables and files, and storage for job outputs."""
