"""Structured Streaming jobs over raw trip files as they land in the lake."""
