"""Structured Streaming jobs built from the batch operators.

Every job takes a streaming DataFrame (the broker source, or a folder of files arriving) so
the same code runs on Kafka in production and on a file stream offline. Writes happen in
``foreachBatch`` and are keyed by the micro-batch id: a retried batch rewrites exactly the
partitions it wrote before, so nothing is written twice.
"""
