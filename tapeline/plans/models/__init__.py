"""Statistical models of the market and feeds. Predictions cover only out-of-sample dates."""
