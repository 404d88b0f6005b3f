"""DataFrame -> DataFrame transforms. Each takes and returns lazy DataFrames, so they
compose with ``DataFrame.transform`` and Catalyst plans the whole chain at once.

Groupings, calendars, joins and windows are prefixed with ``keys`` (by default the
athlete), so one job serves every athlete at once.
"""
