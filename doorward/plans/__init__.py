"""Batch jobs, organized by domain.

Each subpackage defines functions over DataFrames and tables, and its ``queries`` module runs them
on a data directory as ``query(spark, data_dir)``.
"""
