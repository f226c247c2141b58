"""Readers and writers for Parquet tables, directory trees, MAT files, images and databases."""
