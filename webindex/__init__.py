"""Turn a web crawl into a ranked keyword index with Apache Spark."""

__version__ = "0.1.0"
