"""Airport operations analytics on PySpark: flights, timetables, weather and car parks."""

__version__ = "0.1.0"
