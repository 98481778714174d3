"""fxtally: customer and trading analytics of a currency exchange on Spark."""

__version__ = "0.1.0"
