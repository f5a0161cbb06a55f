"""Reusable relational building blocks, each a DataFrame-to-DataFrame function."""
