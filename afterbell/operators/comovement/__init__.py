"""Return co-movement between tickers: correlations, clusters, peers and the market factor.

A self-join of returns on date would shuffle one row per ticker pair and day. Instead, each ticker's
returns are packed into one row, the rows are partitioned into tiles with a bounded number of
tickers, and each tile is computed with a few matrix multiplications.
"""
