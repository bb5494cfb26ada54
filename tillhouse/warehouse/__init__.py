"""Star schema: a transaction-grain fact table with date, store, product and customer dimensions."""
