"""Kafka and file-based topics that share a common message envelope schema."""
