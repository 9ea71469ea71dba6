"""Streaming jobs. Each keeps its checkpoint and outputs in its own directory and resumes there."""
