"""Tables updated incrementally from live feeds with Structured Streaming.

Messages can arrive weeks late and must still be processed, so no stream uses a watermark. Each stream uses
the micro-batch ID as its table version, so reprocessing a batch after a restart is idempotent.
"""
