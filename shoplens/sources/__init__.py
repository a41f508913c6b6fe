"""Schemas, readers and writers for the shop's tables."""
