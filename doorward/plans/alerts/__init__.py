"""Analysis of stored alerts: their lifecycle and their grouping into cases for analysts."""
