"""Blacklisted IPs and networks, and changes to the blacklist over time."""
