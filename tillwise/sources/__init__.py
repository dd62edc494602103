"""Readers and writers for input tables, delivered files, published outputs and the model store."""
