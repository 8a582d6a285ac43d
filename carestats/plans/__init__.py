"""Plans that compose the operators: the lazy per-run graph of prepared
frames, the catalogue of named queries and the whole jobs that write results."""
