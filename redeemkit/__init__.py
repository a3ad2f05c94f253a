"""redeemkit: coupon-redemption analytics on Spark.

From a log of coupon receipts and purchases the library cuts training,
validation and scoring windows, computes customer, merchant and
customer-merchant features as of a cutoff date, trains and evaluates
classifiers and rankers with Spark MLlib, and reports ROC curves, AUC,
per-group AUC and accuracy.  Every step is a DataFrame transformation so
that Catalyst plans it and the cluster runs it.

Layout:

* ``functions``  - column expressions (discount parsing, safe ratios, labels)
* ``sources``    - table schemas, readers, headerless text files, versioned stores
* ``operators``  - DataFrame -> DataFrame building blocks (classification,
  windows, feature counts, joins, metrics, profiles, data quality)
* ``models``     - MLlib estimators and the pairwise boosted ranker
* ``plans``      - the named jobs, each a function of ``(spark, data_dir)``
* ``streaming``  - Structured Streaming versions of the pair counts and the
  scoring features
"""

__version__ = "0.1.0"
