"""Models fitted to samples and lane statistics."""
