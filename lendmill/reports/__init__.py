"""Reports on markets, holders, accounts, loans and prices."""
