"""Readers and writers: input tables, the lake, readings tables and file decoders."""
