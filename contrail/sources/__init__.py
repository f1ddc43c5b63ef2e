"""Raw-table readers with fixed schemas, CSV at the edges and stored tables."""
