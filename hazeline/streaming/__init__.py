"""Structured Streaming jobs. No watermarks are set, so readings are never dropped for being late."""
