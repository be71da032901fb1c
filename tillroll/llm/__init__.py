"""Preparation of text corpora for language-model training: scans, deduplication, filtering, mixing and archives."""
