"""sources of sluice."""
