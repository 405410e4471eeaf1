"""Structured Streaming jobs: the same operators as the batch jobs, run continuously.

Sources are file streams (the format is a parameter). Sinks are idempotent:
``foreachBatch`` writers replace a folder named for the micro-batch, and the
built-in file sink commits through the checkpoint, so a stop and restart from the
checkpoint neither loses nor repeats output.
"""
