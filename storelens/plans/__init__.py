"""The app-listing recipe and the named reports and jobs built on it.

Every public report function takes ``(spark, tables_dir)``, reads the listing
tables under ``tables_dir`` and returns a lazy DataFrame.
"""
