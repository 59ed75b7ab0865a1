"""Structured Streaming jobs over file sources. All jobs resume from their checkpoints."""
