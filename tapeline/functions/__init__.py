"""Column expressions for feed text parsing, date and time arithmetic, and exact price math."""
