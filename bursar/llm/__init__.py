"""Operators for preparing text corpora: language, licences, duplicates, mixing, sharding, tokens, personal data."""
