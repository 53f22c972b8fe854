"""canvass: election tabulation and receipt audit on Apache Spark.

The library reads precinct-level returns (batch files or a stream), totals
them at six geographic levels, answers drill-down results queries, parses
voting-machine receipt QR text in bulk and audits it against the official
totals. Every operator takes and returns Spark DataFrames; the ``plans``
package wires them into jobs over a folder of input tables.
"""

__version__ = "0.3.0"
