"""Readers, writers and storage layouts."""
