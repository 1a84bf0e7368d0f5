"""Reusable DataFrame operators: validation, pairing joins, ranking, de-duplication."""
