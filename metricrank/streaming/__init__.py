"""Structured Streaming jobs. Each stores its checkpoint and output in a single folder.

Results are independent of micro-batch boundaries and of when a query is stopped and restarted.
Late data is never dropped: only ``screening`` has a watermark, and it is used solely for state
eviction.
"""
