"""Structured Streaming jobs whose output tables match the result of a batch run over all pings.

Late pings are never dropped, so watermarks cannot be used to evict state. History is kept in tables partitioned by
day instead. Each micro-batch looks up only the vehicles and days it contains, and appends the resulting changes.
"""
