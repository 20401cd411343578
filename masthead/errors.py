"""Exceptions that callers are expected to handle."""


class MastheadError(Exception):
    """Base class for this package's exceptions."""


class LoadRefused(MastheadError):
    """A feed failed validation before anything was published. The message names the check."""


class CrawlFailedError(LoadRefused):
    """A page could not be fetched, so the crawl is incomplete and was not stored."""


class MissingTable(MastheadError):
    """A table was not found in the store or its inputs."""


class ConcurrentChange(MastheadError):
    """Another writer modified the store after this job read it. The job can be retried."""
