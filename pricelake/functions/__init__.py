"""Column expressions for payloads, prices and times."""
