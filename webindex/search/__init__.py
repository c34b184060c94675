"""Batch execution of logged search queries and evaluation of result quality."""
