"""Data contracts shipped with the package."""
