"""Inputs: the landed-row tables and landing folders of files."""
