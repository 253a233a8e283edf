"""pluvio: Spark jobs that turn raw daily weather observations into model-ready training data."""

__version__ = "0.1.0"
