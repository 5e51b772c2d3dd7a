"""Readers for message-log records, consumer-group offsets and dimension tables."""
