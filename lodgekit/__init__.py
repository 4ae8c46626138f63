"""lodgekit: Spark-native cleaning, feature and price-model jobs for short-term rental listings.

The package is layered:

* ``functions``  - column expressions (parsing, hashing, geometry, text) that stay inside
  Spark's generated code;
* ``operators``  - schema-agnostic DataFrame -> DataFrame building blocks (filters, profiles,
  quantiles, imputation, encodings, splits, metrics, de-duplication);
* ``sources``    - readers and writers (Parquet tables, raw CSV export chunks, versioned tables);
* ``plans``      - the listing jobs themselves, each a function of ``(spark, tables_dir)``;
* ``streaming``  - Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
