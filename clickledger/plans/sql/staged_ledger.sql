SELECT * EXCLUDE (loaded_at) FROM ledger
