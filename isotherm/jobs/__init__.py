"""Batch jobs that combine operators and models and write the results."""
