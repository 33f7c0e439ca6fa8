"""Readers for stored tables, the trade stream and provider documents."""
