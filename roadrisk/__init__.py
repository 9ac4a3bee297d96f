"""roadrisk: road-incident analytics on Spark.

Cleans accident records, reports on them by time, place, weather and road
feature, joins them to station weather to build labelled site-hours, finds
hotspots and trains, explains and applies accident-risk models.  Every job is a
DataFrame-to-DataFrame function, so Spark plans, partitions and shuffles the
work; nothing passes whole through the driver.
"""

__version__ = "0.1.0"
