"""DataFrame operators: enrichment joins, summaries, windows and analytic reports."""
