"""Column expressions composed of Spark built-in functions.

Invalid input returns null and never raises, regardless of the session's ANSI mode or time zone.
"""
