"""Structured Streaming jobs over the message topic.

Every job takes a streaming DataFrame of messages (Kafka or an envelope
folder), keeps its progress in a checkpoint under the session's shared work
folder, and writes through sinks that make a replayed micro-batch rewrite its
own output instead of adding to it.
"""
