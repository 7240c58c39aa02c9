"""Structured Streaming jobs.

Sinks are ``foreachBatch`` writers that store each micro-batch's output under
its batch id with dynamic partition overwrite, so a micro-batch replayed after
a failure replaces its own earlier output instead of adding to it. Together
with the query checkpoint this gives exactly-once results after a stop and
restart.
"""
