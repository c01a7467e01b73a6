"""DataFrame transformations: decode, validate, score and rank."""
