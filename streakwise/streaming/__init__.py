"""Structured Streaming jobs: the batch reports kept current as rows arrive.

Every job reads arrivals with ``readStream``, keeps its progress in a
checkpoint folder and writes each micro-batch under its own ``epoch=<id>``
folder, which appears with one rename.  A restart replays an unfinished
micro-batch with the same id and the same rows and leaves finished folders
alone: nothing is lost and nothing counts twice.  Readers take, per key, the
row of the latest epoch.
"""
