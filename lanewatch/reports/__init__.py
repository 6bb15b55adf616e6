"""Read-only delay reports, including dashboard aggregates, episodes and comparisons."""
