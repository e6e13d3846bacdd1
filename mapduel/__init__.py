"""mapduel: head-to-head contest analytics on Spark.

The library turns landed esports match documents and veto logs into a
contest table (one row per played map), derives point-in-time features
(form, head-to-head rates, Elo ratings, encodings), profiles and validates
datasets, makes reproducible splits, trains and calibrates win-probability
models with MLlib, and evaluates and routes those models.

Every operator is a ``DataFrame -> DataFrame`` function; column names and
constants are parameters.  Jobs that read a folder of Parquet tables live in
:mod:`mapduel.plans`.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
