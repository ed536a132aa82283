"""Reporting queries for dashboards and exploratory analysis."""
