"""Query plan helpers shared by the operators: staging, skew-safe joins, ranking and reshaping."""
