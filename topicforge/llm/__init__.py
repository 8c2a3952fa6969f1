"""Preparing text for training language models: extraction, scanning,
quality, de-duplication, token counts, mixing and packing."""
