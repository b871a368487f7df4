"""Idempotent batch jobs that write the silver, warehouse and gold layers."""
