"""Flattened tables, histories, charts and models built from the archive of decoded playlist crawls."""
