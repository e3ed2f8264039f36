"""Incident response: review prioritization, block recommendations and ban durations."""
