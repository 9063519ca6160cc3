"""DataFrame-to-DataFrame operators, grouped by the part of the lake they serve."""
