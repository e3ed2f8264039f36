"""Loading staged rows into the dashboard's serving tables."""
