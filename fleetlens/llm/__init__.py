"""Corpus preparation for language-model training: filtering, de-duplication, sharding and packing."""
