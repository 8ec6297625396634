"""Team ratings computed on the matchup graph."""
