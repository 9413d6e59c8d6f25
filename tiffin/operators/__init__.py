"""Relational building blocks shared by the reports, written to survive skewed keys."""
