"""Batch jobs that read input data or stored tables and write warehouse tables."""
