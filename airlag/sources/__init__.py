"""Data sources and sinks: files, message logs, stored tables and shared scratch space."""
