"""Readers and writers: binary file listings, JSON Lines records, NIfTI
volume and STL mesh decoders, keyed snapshot stores."""
