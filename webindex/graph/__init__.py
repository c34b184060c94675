"""Algorithms on the link graph, whose nodes are the pages and every URL that they link to."""
