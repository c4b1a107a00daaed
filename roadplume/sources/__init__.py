"""Readers, writers and stores for samples, lane statistics, bridge features and street maps."""
