"""catqueue: cataloging-backlog analytics on Spark.

The library selects uncataloged items from catalog extracts, routes them to
backlog profiles, classifies them against landed union-catalog records
(MARCXML), keeps an incrementally refreshed verdict cache, and produces
picklists, count trends and backlog size/age summaries. Every step is a
DataFrame transformation; see README.md for the job catalogue.
"""

__version__ = "0.1.0"
