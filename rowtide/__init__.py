"""Change data capture (CDC) analytics for a marketplace, built on PySpark.

CDC messages are validated and appended to version tables. Dimensions, facts, marts, data
quality checks and monitoring metrics are computed from the latest version of each row.
"""

__version__ = "0.1.0"
