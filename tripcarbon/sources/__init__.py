"""Readers and writers: trip files, the factor lookup, file bookkeeping, tables and CSV."""
