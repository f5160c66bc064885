WITH market AS ${universe_snapshot} SELECT * FROM ${movers}
