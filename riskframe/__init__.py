"""riskframe: retail-bank customer and loan analytics on Spark DataFrames.

Subpackages:

* ``sources``   -- typed readers and writers of the customer tables.
* ``functions`` -- column expressions: features, scores, exact rounding, keyed draws.
* ``operators`` -- DataFrame-to-DataFrame operators: cleaning, reports, ranks,
  trends, profiles, sampling, key checks.
* ``modeling``  -- MLlib classifiers, metrics and k-means segmentation.
* ``plans``     -- end-to-end jobs over a folder of tables.
* ``streaming`` -- Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
