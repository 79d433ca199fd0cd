"""Relational building blocks: upload cuts, scoped joins, row numbering."""
