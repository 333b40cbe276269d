"""Structured Streaming jobs. Each resumes from its checkpoint in the warehouse.

All jobs accept `every`, the micro-batch trigger interval. If it is omitted, the job processes all
available data and then stops.
"""
