"""Tree models built on ``pyspark.ml``: learners, target transforms, feature vectors and mixtures."""
