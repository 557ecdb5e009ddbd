"""Readers for stored tables, landed result files, captured feed payloads and fixture pages."""
