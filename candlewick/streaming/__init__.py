"""Structured Streaming jobs: the same operators on unbounded input, with watermarks,
keyed state and checkpoints so that a restart neither loses nor repeats output."""
