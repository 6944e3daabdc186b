"""Incremental versions of the batch jobs on Structured Streaming.

Sources are the raw tables read as file streams; every query keeps its progress
in a checkpoint folder, so a stopped query restarts where it left off. Results
that change over time are kept as a changelog: each micro-batch writes the rows
it changed into its own ``batch_id=N`` folder, overwriting that folder if the
batch is replayed after a failure, so a replay never duplicates output. Reading
a result takes the newest row per key.
"""
