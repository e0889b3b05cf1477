"""DataFrame operators: profiling, first normal form, dependency checks and
discovery, decomposition, rejoin checks, storage and changes."""
