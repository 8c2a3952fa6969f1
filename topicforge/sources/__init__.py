"""Readers and writers: dump records, JSON Lines corpora, stop words, tables."""
