"""plaintive: Spark-native analytics for consumer complaints.

Complaints arrive as JSON messages on a topic or as stored web pages. The
library decodes and stores them, removes duplicates, derives each
complaint's brand and industry sector, labels severity and service-quality
(SERVQUAL) dimension with keyword rules and recorded language-model replies,
and reports distributions, top brands and sector summaries.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, joins, aggregations, windows and Structured Streaming, so the
same code runs on a laptop and on a large cluster.
"""

__version__ = "0.1.0"
