"""Readers for the shop's stored tables and raw text lines."""
