"""Prepare crawled text for language-model training: extract, filter, deduplicate, mix and pack.

Nothing else in the library depends on this package.
"""
