"""Packaged configuration files (the QA code book)."""
