"""Structured Streaming jobs that keep the store, profiles and daily figures current."""
