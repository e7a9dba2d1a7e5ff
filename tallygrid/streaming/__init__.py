"""Structured Streaming jobs.

Each job takes a streaming DataFrame and returns a `DataStreamWriter` for the caller to start with
a trigger of their choice. Transactions can arrive years late, so no job uses a watermark or drops
late data. A state store could never evict entries, so state is kept in stored tables instead,
and each micro-batch reads only the partitions it affects.
"""
