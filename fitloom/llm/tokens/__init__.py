"""Byte-level BPE encoding, token counting and sharding."""
