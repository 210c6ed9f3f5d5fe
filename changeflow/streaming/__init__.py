"""Continuous jobs on Structured Streaming.

Each job reads its topics as streams from the earliest message, keeps its
progress and state in a checkpoint folder, and writes through a sink that
tolerates a replayed micro-batch, so a restart neither loses nor repeats
output. The same builders serve a live topic (``trigger(processingTime=...)``)
and a bounded catch-up run (``trigger(availableNow=True)``).
"""
