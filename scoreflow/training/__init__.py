"""Train the pipelines used in model packages."""

UNLIMITED_ITERATIONS = 1_000_000
"""Value for MLlib's `maxIter`, high enough that only the convergence tolerance stops training."""

MAX_VOCAB_SIZE = 2**31 - 1
"""Value for MLlib's `vocabSize`, high enough that no token or category is dropped."""
