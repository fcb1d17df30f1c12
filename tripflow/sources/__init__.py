"""Readers for source data: trip files, weather payloads, zone lookups and scoring requests."""
