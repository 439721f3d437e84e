"""Structured Streaming jobs that consume the event feed.

Each job stores its checkpoint and tables in one ``output_dir``. Restarting with the same directory
resumes without data loss or duplicates. No job uses a watermark: device clocks can be skewed by years and
events can arrive weeks late, so one bad clock could advance the watermark and cause valid rows to be dropped.
"""
