"""Readers for input tables and landed JSON and CSV files, and clients for the upstream services."""
