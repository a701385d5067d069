"""Batch jobs that read sources, apply operators and write tables to an output directory."""
