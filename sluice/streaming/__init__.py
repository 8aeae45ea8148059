"""streaming of sluice."""
