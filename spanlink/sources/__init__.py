"""Readers and writers of the pipeline's raw inputs and tables."""
