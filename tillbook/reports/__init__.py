"""Data quality and business reports.

Sales are aggregated map-side before any window function runs, so a window partitioned by store or
currency holds one row per day, week or hour, regardless of sales volume.
"""
