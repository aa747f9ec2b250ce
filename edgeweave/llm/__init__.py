"""Operators that prepare training text: filtering, deduplication, search, mixing and tokenising."""
