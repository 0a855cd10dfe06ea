"""Column-level helpers: type normalisation, ordering, hashing draws, typed JSON."""
