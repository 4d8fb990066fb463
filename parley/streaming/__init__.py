"""Structured Streaming jobs that keep the message table and period volumes current."""
