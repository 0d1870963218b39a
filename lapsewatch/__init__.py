"""Customer-retention analytics on Spark: from invoice lines to priced, ranked campaigns."""

__version__ = "0.1.0"
