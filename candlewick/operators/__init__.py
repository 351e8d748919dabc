"""DataFrame-to-DataFrame operators over candles, trades, feeds, calls, messages and logs."""
