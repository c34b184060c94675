"""Read-only reports on the crawl, links, hosts and ranks."""
