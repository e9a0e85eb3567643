"""Readers and writers for declared tables, raw CSV lines, score files and incremental tables."""
