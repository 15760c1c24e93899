"""Restartable batch jobs that maintain persisted tables in caller-specified folders."""
