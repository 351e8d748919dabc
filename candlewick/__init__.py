"""candlewick: market-candle (OHLCV) analytics on Spark DataFrames and Structured Streaming.

Raw exchange pages, candle topic records and trades become typed, deduplicated candles at
intervals from one minute to one month; the library computes per-stream means, moving
averages and RSI over them, and covers the data work around such feeds: validation, routing
to subscribers, sliding-window admission and partitioned logs.

Every transform is a function from DataFrame to DataFrame; sources and sinks sit at the
edges so the same transform serves batch and streaming where Spark allows.
"""

__version__ = "0.1.0"
