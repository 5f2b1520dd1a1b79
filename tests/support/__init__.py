"""Shared test utilities: synthetic tables, a pure-Python reference decoder and comparison helpers."""
