"""Preparation of text corpora for training language models: cleaning, duplicates, tokens and shards."""
