"""Structured Streaming jobs that incrementally update stored tables as files arrive.

These jobs accept arbitrarily late data, so none uses a watermark. State is kept per seller, loan
or applicant; anything that would grow with the row count is stored in Parquet tables instead.
"""
