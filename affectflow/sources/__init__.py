"""Readers with declared schemas for the corpora and lexical resources, and sinks."""
