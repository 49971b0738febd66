"""Readers for the published monthly files and their manifest."""
