"""Readers and writers: catalog extracts, responses, cache, history and reports."""
