"""gridlens: Spark-native analytics for household electricity meter readings.

The library loads raw meter readings, cleans and merges them, reports
time-of-day load, daily voltage and sub-meter averages, and trains,
compares, saves and applies voltage regression models.  Every step is a
function from DataFrame to DataFrame (or a job that wires such functions
to input and output locations), so Catalyst plans the work end to end.
"""

__version__ = "0.1.0"
