"""Structured Streaming queries and the stages of the traffic monitor."""
