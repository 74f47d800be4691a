"""Whole jobs built from the operators: processing, loads, dashboards, checks, models."""
