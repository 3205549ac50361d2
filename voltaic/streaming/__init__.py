"""Structured Streaming versions of the session, energy and quality layers."""
