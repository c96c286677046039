"""Validate and apply field-level customer edits, and track their history."""
