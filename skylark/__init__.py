"""skylark: batch and streaming analytics on Spark DataFrames.

Four workloads share this package:

* station temperature statistics from a daily weather feed
  (means, partial summaries, yearly series, coverage checks);
* link extraction from a wiki page dump, link-graph building and
  PageRank-style link ranking;
* ranking jobs that read and write text graph snapshots;
* presence prediction from wide survey checklists with a random forest.

Every public function takes and returns DataFrames (or writes them);
the work runs as Spark jobs, so it scales with the cluster.
"""

__version__ = "0.1.0"
