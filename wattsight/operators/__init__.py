"""Report operators: plain ``DataFrame -> DataFrame`` functions.

They know nothing of where tables live; thresholds are keyword arguments with
the dashboard's defaults.  Every statistic is computed per ``facility_id`` for
all facilities in one job.
"""
