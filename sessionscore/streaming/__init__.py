"""Structured Streaming queries for the bronze, silver and gold layers and their consumers."""
