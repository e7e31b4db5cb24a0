"""Structured Streaming jobs: ticket files, the order topic, the keyed-table log and hash commands."""
