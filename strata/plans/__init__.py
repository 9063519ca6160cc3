"""Layer-to-layer runs of the lake: Bronze landing, Silver flattening, Gold aggregation."""
