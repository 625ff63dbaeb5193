"""Preparation of text and vectors for training language models.

Each module holds one operator: language identification, near-duplicate joins,
pseudonyms for personal data, source mixing, packing into sequences, removal of
repeated passages, toxicity scores, vector searches and training-order shards.
"""
