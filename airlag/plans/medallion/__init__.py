"""Medallion layers: bronze (raw copy), silver (cleaned reports) and gold (reporting and features)."""
