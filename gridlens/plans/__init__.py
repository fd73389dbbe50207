"""Jobs and named queries over the stored tables.

Each function here takes a Spark session and the folder holding the
tables (``meter_readings``, ``meter_files``, ``meters``) and returns a
DataFrame; job functions also take output locations and write to them.
"""
