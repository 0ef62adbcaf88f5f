"""Structured Streaming jobs.

Every job writes its results through ``foreachBatch`` into a
``ChangeLog`` tagged with the micro-batch id, so a batch replayed after a
failure is skipped, and keeps its progress in a checkpoint folder so a
restarted job resumes without double counting.
"""
