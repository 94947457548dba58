"""``pyspark.ml`` stages and training helpers: TF-IDF, text cleaning, classifiers."""
