"""clusterwatch: k-means anomaly detection on network-connection records, built on Spark.

The library learns what normal traffic looks like from labelled connection
records, sets a distance threshold per k-means cluster, and flags records
that fall beyond their nearest cluster's threshold.  Every step is a
DataFrame, MLlib or Structured Streaming operation, so the same code runs on
a laptop or a large cluster.

Sub-packages:

* ``sources``   -- reading tables, landed CSV lines and stored detectors; writing results.
* ``functions`` -- column expressions: cell parsing, scaling, nearest-centre search,
  the seeded split hash and exact distributed percentiles.
* ``operators`` -- DataFrame-to-DataFrame steps: splits, feature preparation,
  clustering, per-cluster profiles and scoring.
* ``plans``     -- end-to-end jobs: training, calibration, the k sweep and reports.
* ``streaming`` -- Structured Streaming jobs that score arriving traffic.
"""

__version__ = "0.1.0"
