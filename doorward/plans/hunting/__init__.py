"""Threat hunting over the archive for attacks that the two streaming rules do not detect."""
