"""adpulse: advertising analytics on Spark.

Turns raw bidding logs into typed tables, reports request / auction /
engagement funnels, builds weighted audience profiles, resolves device ids
into people, summarises geocoder points of interest and maintains a
day-partitioned campaign-delivery warehouse.  Every operator is a
DataFrame-to-DataFrame function; the jobs in ``adpulse.plans`` and
``adpulse.streaming`` compose them over tables read from a data folder.
"""

__version__ = "0.1.0"
