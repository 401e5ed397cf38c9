"""quire: text-corpus analytics on Spark.

Word counts, book ingest, header metadata, hashed TF-IDF similarity and an
author influence network over collections of plain-text books, written as
DataFrame transformations that Catalyst can plan and scale out.
"""

__version__ = "0.1.0"
