"""Models trained on the observation log. Their output is advisory and never modifies events or the watchlist."""
