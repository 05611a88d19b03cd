"""Readers and writers for archives, stored tables, poll responses, polygon text and GeoJSON."""
