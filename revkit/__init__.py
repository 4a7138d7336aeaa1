"""revkit: product-review analytics as Spark DataFrame jobs.

Sub-packages:

* ``functions``  -- column expressions (text cleaning, parsing, keyed hashing).
* ``sources``    -- reading raw tables and delivered text lines, writing tables and reports.
* ``operators``  -- DataFrame -> DataFrame building blocks (curation, KPIs, text, graph,
  sentiment, recommender, embeddings, merges, approximate summaries).
* ``plans``      -- named jobs that read the raw tables from a folder and return a result.
* ``streaming``  -- Structured Streaming jobs over delivered review lines.
"""

__version__ = "0.1.0"
