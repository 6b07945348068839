"""Quote enrichment from trade data: last trade, moving average, closing prices and price moves."""
