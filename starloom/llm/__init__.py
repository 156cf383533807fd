"""Preparing text corpora for training language models: filters, dedup, classifiers, mixing and archives."""
