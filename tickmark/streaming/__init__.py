"""Structured Streaming monitors that update audit tables as records arrive.

No monitor uses a watermark, because late-arriving audit evidence must never be dropped. Each stores
its checkpoint alongside its tables and resumes from it, so results do not depend on batch
boundaries, arrival order or restarts.
"""
