"""Readers of landed inputs and writers of the vote table and reports."""
