"""Structured Streaming jobs: incremental versions of batch jobs whose inputs arrive over time.

Each job keeps its state in Spark's state store under a checkpoint folder and writes every
micro-batch into its own output folder, named by batch id and overwritten on replay, so a restart
after a failure neither loses nor repeats rows. Readers resolve the final state by keeping, per
key, the output of the latest batch.
"""
