"""DataFrame-to-DataFrame operators of the trading analytics."""
