"""Streaming jobs over invoice files and their restart-safe batch log."""
