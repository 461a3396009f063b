"""Preparation of text corpora for language-model training: packing, deduplication,
classification, decontamination, and search for secrets and personal data."""
