"""Operators that turn raw documents into training data: filters, near-duplicates, secrets, tokens, archives."""
