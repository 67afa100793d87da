"""Structured Streaming jobs: webhook deliveries in, raw orders, rejects and ledger out."""
