"""ratecraft: star-rating prediction on Spark.

From two rating exports (training and validation) and two profile exports
(businesses and users) the package builds typed, validated tables; computes
item-to-item Pearson similarities; predicts ratings by item-based
collaborative filtering with a fallback chain; builds a 14-feature table for
boosted regression trees; tunes, saves and scores the model; blends the two
predictions and reports their error.  Every step is a DataFrame or Spark ML
job that keeps the data distributed.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming", "models"]
