"""trialcart: first-purchase (trial) analytics for retail basket data on Spark.

The library answers one question end to end: when does a household buy a
product for the first time, and what about the price, the promotion, the
coupon campaign and the household makes that purchase a trial?  It screens
product categories, labels first purchases, enriches basket lines with
prices, promotions, demographics and campaigns, profiles the result, and
trains, tunes, stacks and explains classifiers on it.  Every step is a
DataFrame transformation or an MLlib estimator, so the same code runs on a
laptop and on a cluster.
"""

__version__ = "0.1.0"
