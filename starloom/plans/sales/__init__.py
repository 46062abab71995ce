"""A wholesaler's sales mart: extracts, dimensions, order facts and reports."""
