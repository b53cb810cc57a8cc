"""Structured Streaming jobs over the change stream: landing messages in the lake without
repeats, and hourly change counts that stay correct for late messages."""
