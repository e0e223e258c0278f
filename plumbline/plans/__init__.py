"""Batch jobs that compose operators, write warehouse tables and report run status."""
