"""Restartable batch jobs that read an input directory and write tables to an output directory."""
