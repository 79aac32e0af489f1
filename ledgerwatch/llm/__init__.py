"""Operators for preparing text corpora: quality, language, duplicates, secrets, tokens, packing and shards."""
