"""``DataFrame -> DataFrame`` operators over snapshot, history and ledger tables."""
