"""Preparation of text corpora for training language models: quality, duplicates, secrets, mixing, tokens, shards."""
