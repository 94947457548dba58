"""affectflow: emotion analytics on large text tables with Spark.

The library cleans and tokenises post text, scores it against an emotion
lexicon, harmonises label taxonomies, builds TF-IDF and word-vector features,
makes reproducible splits, trains MLlib classifiers and evaluates them.  Every
step is a DataFrame operator or an ``pyspark.ml`` stage; lexicons, stop lists,
lemma dictionaries and word vectors are ordinary tables passed in by the caller.
"""

__version__ = "0.1.0"
