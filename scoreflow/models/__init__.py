"""Model packages: configuration, storage, and pipelines built from coefficients."""
