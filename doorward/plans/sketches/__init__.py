"""Approximate IP statistics from compact sketches that can be stored and merged."""
