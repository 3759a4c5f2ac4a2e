"""Structured Streaming variants of ingestion, onsets, code slots and pairs."""
