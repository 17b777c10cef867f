"""Market analytics computed directly from raw fills, candles, snapshots and order books."""
