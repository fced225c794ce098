"""Reusable DataFrame transformations used to build the report and all other queries."""
