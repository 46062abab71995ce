"""Structured Streaming versions of the loads, publishing each micro-batch exactly once.

Late data must never be dropped, so watermarks cannot be used to evict state. State is stored in
warehouse tables instead, which can grow beyond an executor's capacity and are read only for the
current batch's ID range.
"""
