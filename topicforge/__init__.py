"""topicforge: find and name the topics of a large text corpus with Spark.

The package reads wiki-style XML dumps and JSON Lines corpora, cleans and
tokenises text, builds term-count and word-embedding features, groups
documents with k-means or LDA, names each group with a few words, and
profiles category tags. Everything is a function from DataFrames to
DataFrames; the caller owns the SparkSession.

Sub-packages:

* ``functions`` - column expressions (text cleaning, tokens, vector maths).
* ``sources``   - readers and writers for dumps, JSON Lines and tables.
* ``operators`` - relational building blocks (terms, vocabularies, labels,
  category counts, sketches, model fitting).
* ``plans``     - end-to-end jobs composed from the operators, one function
  per job taking ``(spark, data_dir)``.
* ``streaming`` - the same jobs as restartable Structured Streaming queries.
"""

__version__ = "0.1.0"
