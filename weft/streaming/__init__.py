"""Structured Streaming jobs.

Every job takes a streaming DataFrame (Kafka, socket or file source), the
folder of its outputs and a checkpoint folder, and returns the started query.
Outputs are written by ``foreachBatch`` into a partition named after the
batch id, overwriting it, so a batch replayed after a restart writes the same
rows again instead of adding them: offsets, state and output agree.
"""
