"""Detection of attacks that are visible only in account and host access patterns."""
