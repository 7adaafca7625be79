"""Batch language model inference over a table of requests."""
