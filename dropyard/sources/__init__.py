"""Readers and writers: explicit-schema table reads, versioned table writes, and
the parsers of landed payload logs (catalog loads, webhooks, order pages)."""
