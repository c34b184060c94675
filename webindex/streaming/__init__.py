"""Structured Streaming jobs that consume the crawler's logs.

No job drops late data, and results do not depend on input order or micro-batch boundaries.
"""
