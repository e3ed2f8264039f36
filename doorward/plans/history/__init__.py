"""Event archive partitioning and rule replays over archived events."""
