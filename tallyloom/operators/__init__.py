"""Reusable DataFrame operators for analyses and jobs."""
