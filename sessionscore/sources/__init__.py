"""Readers and writers for event files, tables and saved models."""
