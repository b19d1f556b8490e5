"""Readers of stored tables, text lists and company-facts documents, and fetching."""
