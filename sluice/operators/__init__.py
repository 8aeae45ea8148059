"""operators of sluice."""
