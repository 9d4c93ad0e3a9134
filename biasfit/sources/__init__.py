"""Readers and parsers for the rating history, the film catalog, received
rating files and zip exports."""
