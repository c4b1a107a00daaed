"""Column expressions: projections, planar geometry, the hexagonal grid and text formats."""
