"""Readers and writers for input tables, raw API pages, uploads, score files and the warehouse."""
