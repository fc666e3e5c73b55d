"""Inputs and outputs: parquet tables by column name, CSV scans, the raw CSV landing,
catalog tables and safely replaced stored tables."""
