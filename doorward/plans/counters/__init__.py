"""Stored counters: rollups for long time ranges and data quality audits."""
