"""Spark jobs for a chain of small shops: listings, reports, checkout, purchasing and audits."""

__version__ = "0.1.0"
