"""visitlens: clickstream conversion analytics and prediction on Spark.

The library rolls raw web hits up to visits, derives campaign, device, calendar
and location features, learns category lists and outlier bounds that replay
unchanged on new data, trains and cross-validates class-balanced classifiers,
and scores visits in bulk. Every step is a Spark DataFrame or MLlib job.
"""

from visitlens.config import FeatureConfig

__all__ = ["FeatureConfig"]
__version__ = "0.1.0"
