"""functions of sluice."""
