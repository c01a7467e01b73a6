"""Sinks for predictions and dead letters. Each sink is a callable that takes (rows, batch)."""
