"""fieldrx: pharmaceutical field-sales analytics on Spark.

The package turns raw, dirty prescriber, prescription, territory, targeting and
visit-note tables into trusted tables, measures their quality, masks personal
data, answers metric questions without double counting, searches the notes and
joins numbers to notes with the evidence for every answer.

Layout:

* ``sources``   declared schemas, raw-table readers, versioned table layers
* ``functions`` column expressions: label vocabularies, text patterns, dates
* ``operators`` DataFrame -> DataFrame building blocks
* ``plans``     the named jobs, each a function of ``(spark, data_dir)``
* ``streaming`` Structured Streaming jobs that keep trusted tables current
"""

__version__ = "0.1.0"
