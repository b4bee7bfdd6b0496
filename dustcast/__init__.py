"""Spark jobs for environmental monitoring: weather-station readings and PM10 dust samples.

The package cleans raw lab and station data, keeps the typed tables current, rolls readings
up by station and day, joins them to dust samples and trains classifiers that predict whether
a sample reaches the 150 µg/m³ regulatory limit.  Every function is a plain
``DataFrame -> DataFrame`` transformation (or a job built from them) so that Catalyst plans,
prunes and parallelises the work.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "ml", "streaming"]
