"""prodlens: product analytics and online-experiment jobs on Apache Spark.

Operators are plain DataFrame-to-DataFrame functions (``prodlens.operators``);
jobs that bind them to the app's tables live in ``prodlens.plans``; continuous
versions of the feed and messenger jobs live in ``prodlens.streaming``.
"""

__version__ = "0.1.0"
