"""tiercast: hierarchical text classification of support tickets on Spark.

The package loads labelled ticket exports, cleans and de-duplicates their text,
splits them reproducibly, builds TF-IDF features, trains a cascade of classifiers
(one per label level, each seeing the labels of the levels above), scores new
messages in batch or as a stream, and evaluates stored predictions.

Sub-packages:

* ``sources``   -- readers, validators and writers for tables and files
* ``functions`` -- column expressions (text cleaning, tokens, bands)
* ``operators`` -- DataFrame -> DataFrame building blocks
* ``ml``        -- vocabulary, TF-IDF vectors and the classifier cascade
* ``plans``     -- end-to-end jobs over a folder of tables
* ``streaming`` -- Structured Streaming jobs
"""

MISSING = "__MISSING__"
LEVELS = ("y2", "y3", "y4")

__all__ = ["MISSING", "LEVELS"]
