"""Exceptions raised by skipscan."""


class DumpError(Exception):
    """Base class for errors that prevent a job from running as requested."""


class InvalidColumnError(DumpError):
    """A column is unknown, is already part of the key, or has a type the operation does not support."""


class InvalidFilterError(DumpError):
    """A filter expression is malformed or incompatible with the column it references."""


class NoMatchingIndexError(DumpError):
    """No index starts with the existing key columns followed by the new column."""


class OutputExistsError(DumpError):
    """The output directory already exists. Its contents were not modified."""


class InvalidLinesError(DumpError):
    """A strict read found lines that are not valid keys."""


class IncompleteDumpError(DumpError):
    """The input directory does not contain a fully written dump."""
