"""Jobs that read tables from the given paths, apply operators and publish the result.

A failed job raises an exception and publishes nothing. Jobs that update a table do so in place
unless ``output`` is given, in which case the updated copy is written there.
"""
