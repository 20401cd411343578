"""Maintain a master list of scholarly journals with Spark."""

from masthead.errors import ConcurrentChange, LoadRefused, MastheadError, MissingTable
from masthead.session import build_session, configure
from masthead.store import TableStore

__all__ = [
    "ConcurrentChange",
    "LoadRefused",
    "MastheadError",
    "MissingTable",
    "TableStore",
    "build_session",
    "configure",
]
