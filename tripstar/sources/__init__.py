"""Readers and writers: monthly trip files, the raw zone and warehouse storage."""
