"""Co-movement between symbols, measured from half-hour quote midpoint returns."""
