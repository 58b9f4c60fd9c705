"""Text mining of large book corpora as Spark DataFrame jobs.

Split text into words, sentences and chapters, remove stop words, compare word frequencies
between authors, score sentiment against lexicons, build document-term matrices and fit topic
models, all with Spark SQL, Structured Streaming and MLlib.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    # Functions that run in Python workers (Arrow batch operators, state functions, vector
    # builders) are sent by value, so executors need no installed copy of this package.
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
