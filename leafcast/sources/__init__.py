"""Readers and writers for event stores, feature records, models and stored tables."""
