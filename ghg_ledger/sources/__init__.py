"""Readers and writers for the inventory's input and output formats."""
