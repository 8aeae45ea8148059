"""plans of sluice."""
