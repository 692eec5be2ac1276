"""Preparing text corpora for training: cleaning, de-duplication, mixing, search and packing."""
