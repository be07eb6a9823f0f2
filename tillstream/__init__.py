"""Ingest, store and analyse e-commerce view and purchase events with Apache Spark."""

__version__ = "0.2.0"
