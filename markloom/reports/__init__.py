"""Report tables for grade analysis charts. Plotting is left to downstream tools."""
