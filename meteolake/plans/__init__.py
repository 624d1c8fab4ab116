"""Batch jobs that load data from one layer of the lake into the next."""
