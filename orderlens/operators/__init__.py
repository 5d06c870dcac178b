"""The analyses over order lines, each a ``DataFrame -> DataFrame`` function."""
