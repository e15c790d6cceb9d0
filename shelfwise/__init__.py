"""shelfwise: product-data extraction and catalog enrichment on Spark.

Stored web pages, supplier feeds and master catalogs go in; product links,
extracted records, consolidated feeds, enriched catalogs and coverage
reports come out, all as DataFrame jobs.
"""

__version__ = "0.1.0"
