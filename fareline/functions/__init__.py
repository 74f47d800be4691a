"""Column -> Column functions: labels, wall-clock time parts and key parsing."""
