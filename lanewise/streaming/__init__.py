"""Structured Streaming jobs for the warehouse.

No job sets a watermark, because rows arrive days late and none may be dropped. Each job takes a
``trigger``. By default it processes all available data and stops, to be restarted by a scheduler.
"""
