"""End-to-end jobs composed from the operators, and the named queries over a table root."""
