"""Service desk lookups of accounts, histories, ZIP codes and bills, per request or in batch."""
