"""End-to-end jobs composed from the operators (prepare, train, score, explain)."""
