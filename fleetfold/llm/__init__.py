"""Operators that prepare text for training language models: duplicates, secrets, packing,
language, tokens, pages and links between near copies."""
