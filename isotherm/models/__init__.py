"""Training, persistence, scoring and evaluation of temperature models."""
