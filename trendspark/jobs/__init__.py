"""Batch jobs that read from input locations and write their results under an output folder."""
