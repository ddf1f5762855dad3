"""Data quality: contracts, rules, profiles, keys and reconciliation. Every check returns its findings as rows."""
