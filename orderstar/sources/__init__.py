"""Readers for landed inputs: record feeds, API pages, ERP costs, deliveries."""
