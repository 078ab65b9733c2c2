"""reelflow: offline recommendation analytics for a short-video viewing log, on Spark.

From a viewing log and a user profile export the library cleans and labels views,
splits them by time, computes item statistics and a popularity baseline, retrieves
candidates through item co-occurrence, ranks them with logistic regression and
gradient-boosted trees, and compares models by exact ROC AUC.  Every step is a
DataFrame-in, DataFrame-out Spark job; fitted models hold DataFrames or MLlib models.
"""

from reelflow.config import Params

__all__ = ["Params"]
