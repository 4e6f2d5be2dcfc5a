"""storelens: profiling, cleaning and analysis of messy app-store listing exports on Spark.

Layout:
    functions   Column -> Column building blocks (number grammar, unit parsing, recodes, missing tests)
    operators   DataFrame -> DataFrame operators that work on any table (profiles, dedup, stats, ranking)
    sources     Readers and writers (listing tables, delivered CSV lines, typed and CSV copies)
    plans       The app-listing recipe and the named reports and jobs built on it
    streaming   Structured Streaming ingest of delivered CSV lines and live category totals
"""

__version__ = "0.1.0"
