"""Accounts receivable analytics: ledger aging, customer exposure and collections."""
