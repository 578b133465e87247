"""Graph analytics on receipt-token transfers between wallets."""
