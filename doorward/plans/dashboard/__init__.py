"""Security dashboard panels."""
