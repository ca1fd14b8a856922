"""Readers that load raw input files and stored tables as typed DataFrames."""
