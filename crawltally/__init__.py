"""crawltally: word counts and per-site statistics over text corpora and
web-crawl archives, as Spark DataFrame operators, batch jobs and streams.

Sub-packages:

* ``functions``  Column -> Column tokenisers, URL host, payload decoding
* ``operators``  DataFrame -> DataFrame filters, aggregations, ranking
* ``sources``    readers for text folders and WARC/WET archives
* ``sinks``      tab-separated and report writers, numbered read-back
* ``plans``      whole queries over the input tables and the batch jobs
* ``streaming``  incremental jobs over arriving files, stored-table merges
"""

__version__ = "0.1.0"
