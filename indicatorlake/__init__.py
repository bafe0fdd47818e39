"""Harmonise country/year indicator data from many publishers on Spark.

Raw sources (decoded spreadsheet cells, CSV and sheet exports) are reshaped
into one long table of ``(country, year, indicator, value)`` rows that records
where every value came from, cleaned, joined to country classifiers and
stored as Parquet. Catalogues, panels, summaries and quality reports run over
that table. Every operator is a ``DataFrame -> DataFrame`` or
``Column -> Column`` function, so the whole build is one lazy Spark plan.
"""

#: Stored tables are reused only by the version that built them, so it changes with every change of their rows.
__version__ = "0.3.0"
