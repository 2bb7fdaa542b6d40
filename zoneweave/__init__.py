"""Small-area population analytics on Spark.

A *unit* (``da_id``) is a small census area and a *zone* (``fsa``) is a postal zone. The two do not
nest, so values are allocated between them using a weighted *crosswalk*. A *catchment* is the set of
zones that one health team serves. A *stratum* is a combination of region, age band and sex.
"""

__version__ = "0.1.0"
