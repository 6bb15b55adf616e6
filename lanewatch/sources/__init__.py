"""Readers for the input tables, the XML feed, the RSS archive and CSV files."""
