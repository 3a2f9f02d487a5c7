"""Structured Streaming jobs that update warehouse tables as sales and corrections arrive.

Late data is always accepted, so these jobs use no watermark. Results are independent of row order, micro-batch
boundaries and restarts.
"""
