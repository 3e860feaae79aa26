"""citelens: research-impact analytics on Spark.

Turns archived bibliographic records, fetched journal pages and feature
message streams into one typed table of papers, scores every paper by its
citations, references and co-authors, and reports impact per subject class
and quarter, with gap filling, running totals and merging across sources.

Every operator is a plain function from DataFrame to DataFrame (chainable
with ``DataFrame.transform``); the jobs in :mod:`citelens.plans.jobs` wire
them to storage.
"""

__version__ = "0.1.0"
