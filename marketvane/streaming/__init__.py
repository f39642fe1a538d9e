"""Streaming jobs. Each reads an input table as a file stream and maintains an output table.

A job processes all available files and returns its table. Rerunning it with the same `output_dir`
resumes from the checkpoint. Data may arrive arbitrarily late, so no watermarks are used.
"""
