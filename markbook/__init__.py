"""Markbook: a star-schema warehouse for exam results, built on Spark DataFrames."""

from markbook.loading.full_load import LoadOptions, bootstrap, load_all
from markbook.loading.loaders import load_files
from markbook.session import build_session
from markbook.warehouse.store import Warehouse
from markbook.warehouse.views import publish_views

__all__ = [
    "LoadOptions",
    "Warehouse",
    "bootstrap",
    "build_session",
    "load_all",
    "load_files",
    "publish_views",
]
__version__ = "0.2.0"
