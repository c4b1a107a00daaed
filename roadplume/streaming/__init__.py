"""Structured Streaming jobs that keep stored tables up to date as samples arrive.

Arbitrarily late samples are accepted, so state is never evicted.
"""
