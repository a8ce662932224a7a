"""Readers and writers for declared tables, CSV, JSON, text, versioned tables and sample data."""
