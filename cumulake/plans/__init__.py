"""Queries and jobs composed from the operators: outputs, dashboard data, checks and loads."""
