"""Operators for preparing text corpora at scale: scoring, search, extraction, cleaning, sampling."""
