"""starlit: rating prediction and similar-item search on Spark DataFrames.

The library predicts the star rating a user would give a business with
item-based collaborative filtering and gradient-boosted trees, blends the
two, evaluates predictions (RMSE and error bands) and finds similar
businesses with MinHash locality-sensitive hashing.  Every step is a
``DataFrame -> DataFrame`` function, so Catalyst plans the whole job and no
data is collected onto the Spark driver.

Subpackages:

* ``sources``   -- declared schemas, readers, raw CSV line parsing, writers
* ``functions`` -- column-level helpers (validity, attribute parsing, errors)
* ``operators`` -- the relational building blocks (means, ids, CF, features,
  model, LSH, evaluation, upserts)
* ``plans``     -- whole jobs over a folder of tables, plus the command line
* ``streaming`` -- scoring pairs that arrive as a stream
"""

__version__ = "0.1.0"
