"""Jobs that prepare text and embedding corpora for training language models:
filtering, deduplication, mixing, packing, web archives and vector search.

Nothing else in the library imports this package."""
