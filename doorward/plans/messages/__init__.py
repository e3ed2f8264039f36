"""Data quality checks for the message log: decoding failures, missing messages and late arrivals."""
