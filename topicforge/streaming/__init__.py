"""The corpus jobs as restartable Structured Streaming queries."""
