"""Reports on the lakehouse layers: data quality, revisions, and price and indicator analytics.

``bars`` and ``indicators`` hold the latest row per symbol and date. ``loads`` holds the full load
history, including overlaps and revisions, and ``trades`` holds raw trades as received.
"""
