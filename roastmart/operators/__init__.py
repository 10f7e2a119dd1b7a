"""Reusable DataFrame operators: dimension and fact builders, star joins, windows, checks."""
