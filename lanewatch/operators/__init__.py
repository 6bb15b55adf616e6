"""DataFrame transforms that reshape the feed and merge it into state."""
