"""skein: text, graph and set-similarity analytics as Spark DataFrame jobs.

The library is organised by role:

* ``skein.functions`` - column expressions: tokenizers, strict number parsing.
* ``skein.sources``   - readers for delivered line tables and text files,
  feed parsers with quarantine, and report writers.
* ``skein.operators`` - composable DataFrame operators (word statistics,
  top-k, graph adjacency, shortest paths, similarity joins, sketches).
* ``skein.plans``     - named end-to-end jobs over a folder of tables.
* ``skein.streaming`` - Structured Streaming versions of the ingest and
  statistics jobs.
"""

__version__ = "0.1.0"
