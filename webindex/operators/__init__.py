"""DataFrame transformations that make up the index build."""
