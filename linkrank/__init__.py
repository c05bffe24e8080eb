"""linkrank: link analysis of wiki dumps on Spark.

The library turns raw ``<page>`` records of a wiki XML dump into a resolved
link graph, ranks pages by damped power iteration, and writes the adjacency
list, the page count and sorted reports of the best pages.  Every step is a
DataFrame operation made of Spark's built-in expressions, so Catalyst plans it
and the executors run it; Python only builds plans.

Layout:

* ``linkrank.functions`` - column expressions (title, body, link and target
  rules, text-line fields, rank ordering keys).
* ``linkrank.sources`` - table readers, the splittable tagged-record scan,
  the text formats of edge lists and rank states, and the result sinks.
* ``linkrank.operators`` - DataFrame-to-DataFrame operators: record parsing,
  graph building, ranking, graph analytics and sketches.
* ``linkrank.plans`` - whole jobs that read a folder of tables and return
  DataFrames, plus the command-line entry point.
* ``linkrank.streaming`` - Structured Streaming versions of the ingest jobs.
"""

from linkrank.session import build_session, scratch_path

__all__ = ["build_session", "scratch_path"]
