"""Readers: trip files of either layout, the zone lookup, and remote monthly files."""
