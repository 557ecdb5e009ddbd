"""Structured Streaming jobs: result ingest, venue snapshot state, payload extraction and arbitrage."""
