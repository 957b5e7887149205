"""Query plan utilities shared by the operators: skew handling, lineage truncation and graph algorithms."""
