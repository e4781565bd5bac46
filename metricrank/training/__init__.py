"""Embedding training: single steps, resumable runs and end-to-end experiments."""
