"""Batch jobs that move polls through the bronze, silver and gold layers."""
