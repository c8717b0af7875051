"""Column expressions: split-date decoding, business codes and surrogate keys."""
