"""Ingest raw files into typed tables and audit the landed data."""
