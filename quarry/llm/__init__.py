"""Preparing text corpora for language-model training: filters, fingerprints, tokenizing and packing."""
