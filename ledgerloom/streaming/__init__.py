"""Structured Streaming versions of the feed jobs: continuous staging and a
running completeness monitor, both restartable from their checkpoints."""
