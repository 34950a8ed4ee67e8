"""Marketplace reporting and playlist crawl processing on Apache Spark."""

__version__ = "0.1.0"
