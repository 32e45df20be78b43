"""An order, payment and customer-history warehouse on Apache Spark."""

__version__ = "0.1.0"
