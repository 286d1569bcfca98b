"""Business logic as DataFrame transformations. ``reports`` binds them to tables."""
