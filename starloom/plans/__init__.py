"""Batch jobs for the three domains: the sales mart, the staff database and the drone fleet."""
