"""Batch reports on a service's input, its models and its output."""
