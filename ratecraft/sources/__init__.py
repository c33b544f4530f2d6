"""Readers and writers for input tables, delimited files, uploads and committed table stores."""
