"""Scans of the raw tables and sinks/scans of the tables jobs hand to each other."""
