"""Structured Streaming jobs: weather cleaning, the origin delay board, the departure match."""
