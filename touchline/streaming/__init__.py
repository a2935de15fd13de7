"""Structured Streaming jobs over the scraper's feed and over prediction requests.

Corrections must be applied even if they arrive years late, so no query uses a watermark. Every micro-batch
ends in an idempotent replace by key, so Spark can safely replay a batch after a restart.
"""
