"""Readers for the library's inputs and the formats it round-trips."""
