"""Operators that turn raw web text and embeddings into training data.

Each module holds one operator over a DataFrame with an id column and a text,
page or vector column; ``queries`` runs each over a table folder.
"""
