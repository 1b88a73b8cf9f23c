"""DataFrame operators: validation, staging, filing rules, indicators, statistics."""
