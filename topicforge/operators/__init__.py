"""Relational building blocks of the topic jobs."""
