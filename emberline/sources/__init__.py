"""Readers and writers for the tables, CSV files and run directories shared between jobs."""
