"""Jobs composed from the operators, and the catalogue of runnable queries."""
