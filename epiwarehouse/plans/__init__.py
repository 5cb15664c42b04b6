"""Data products and reports, each a composition of DataFrame operators."""
