"""Spark jobs for e-commerce data cleaning, data marts, analytics and forecasting."""

from shoplens.session import build_session
from shoplens.sources.dataset import Dataset, load_dataset

__all__ = ["Dataset", "build_session", "load_dataset"]
__version__ = "0.1.0"
