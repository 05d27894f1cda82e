"""Preparation of text corpora for training language models: filters, duplicates, mixing, scoring, token files."""
