"""Jobs per domain: sales warehouse, gradebook, attendance, device catalog, note search, ledger."""
