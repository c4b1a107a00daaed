"""Traffic, emission and map analyses, implemented as DataFrame transformations."""
