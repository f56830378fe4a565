"""flowlake: labelled network-flow exports turned into clean layers and attack reports, on Spark."""

__version__ = "0.1.0"
