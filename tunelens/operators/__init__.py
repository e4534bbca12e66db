"""Relational building blocks: listening joins and aggregates, ranking, titles, catalog cleaning, clustering."""
