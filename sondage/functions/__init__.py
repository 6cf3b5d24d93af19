"""Column-level helpers: names, parsing, text rendering, tokens, labels and predicates."""
