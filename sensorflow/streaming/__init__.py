"""Structured Streaming jobs: the scoring service, running monitors and per-key stateful operators."""
