"""adflow: display-ad recommendation and click-through analytics on Spark.

The package turns shopping behaviour into category and brand preferences,
factorises them with ALS, recalls candidate ads for every user, trains a
logistic click model on impressions and ranks candidates for a table or a
stream of requests.  Every job is a function over DataFrames; the modules are

* ``sources``   typed readers and writers: Parquet tables, CSV files, the
                versioned key-value store and document collections;
* ``functions`` column expressions: ratings, feature vectors, id lists, hashes;
* ``operators`` reusable relational building blocks: action counts, top-k,
                latest-write resolution, keyed merges, budgeted sampling;
* ``plans``     the end-to-end jobs, each a function of ``(spark, data_dir)``;
* ``streaming`` Structured Streaming versions of counting and ranking.
"""

__version__ = "0.1.0"
