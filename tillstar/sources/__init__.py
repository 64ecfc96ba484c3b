"""Readers and writers of the shop's source extracts."""
