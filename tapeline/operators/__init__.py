"""DataFrame-to-DataFrame operators over bars, trades, messages and metrics."""
