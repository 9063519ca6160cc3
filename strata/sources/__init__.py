"""Readers and writers at the edges of the lake: landed tables, Bronze, Silver, Gold and CSV."""
