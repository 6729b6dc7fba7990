"""Structured Streaming jobs: decoded and enriched feeds, the live dashboard
(hot path), ten-minute call windows (warm path) and running tower totals."""
