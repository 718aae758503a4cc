"""Tables maintained incrementally by Structured Streaming.

Accounting periods stay open for months, so no job here sets a watermark or drops late data. Results do not depend on
arrival order, batching or restarts. Every job takes a streaming DataFrame or a folder and returns the started query.
"""
