"""Market quality from quotes: spreads, depth, execution costs and competition between exchanges."""
