"""Domain-agnostic DataFrame operators: temporal joins, ordered scans and graph algorithms."""
