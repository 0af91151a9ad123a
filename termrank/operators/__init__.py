"""DataFrame operators: counting, weighting, searching, ranking and audits."""
