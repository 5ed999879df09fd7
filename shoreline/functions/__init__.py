"""Column-expression builders. Each returns a native Spark ``Column``; none uses a Python UDF."""
