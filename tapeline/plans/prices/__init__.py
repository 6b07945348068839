"""Price history from trades: bars, averages, signals and risk measures."""
