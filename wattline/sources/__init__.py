"""Readers and writers for meter data formats."""
