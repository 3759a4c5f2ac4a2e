"""DataFrame operators: cleaning, signatures, similarity joins, reports,
timelines, graph and approximate operators."""
