"""Generic DataFrame operators: relational helpers, statistics and text statistics."""
