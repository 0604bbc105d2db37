"""tessera: batch analytics on Spark for sparse wide-column tables, graphs and text.

The package is organised by what a module holds:

- ``functions``: Column expressions (entity ids, URL encodings, token cleaning, strict integers).
- ``sources``: readers for tables and raw text lines, and the sinks that write results.
- ``operators``: ``DataFrame -> DataFrame`` building blocks (newest cell versions, profiles,
  friend graphs, PageRank, Bloom filters, ordering within groups).
- ``plans``: complete jobs over a folder of tables, one function per job.
- ``streaming``: Structured Streaming versions of the jobs that must run continuously.
"""

__version__ = "0.2.0"
