"""County health indicators: roll-ups of the three feeds, the wide county profile, and trends."""
