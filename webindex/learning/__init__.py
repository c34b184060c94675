"""Spark MLlib models trained on ratings and logs.

Each job saves its model to a folder, reloads it for scoring, and publishes a ``scores`` table
alongside it. The snapshot metadata (``facts``) records the model path and its test metric.
"""
