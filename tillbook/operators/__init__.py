"""Reusable DataFrame transformations shared by batch jobs, reports and streaming jobs."""
