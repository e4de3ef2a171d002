"""Streaming jobs that update tables incrementally. They accept arbitrarily late data, so none uses a watermark."""
