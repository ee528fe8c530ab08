"""Storage path parsing. Paths are compared verbatim, without trimming or percent-decoding."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# URI scheme for storage that is also mounted on the local filesystem.
MOUNT_SCHEME = "dbfs:"


def os_path(path: Column) -> Column:
    """Return the local path of a mounted file by stripping the mount scheme and an optional ``//`` after it."""
    return F.regexp_replace(path, f"^{MOUNT_SCHEME}(?://)?", "")


def file_name(path: Column) -> Column:
    """Return the basename: everything after the last slash."""
    return F.substring_index(path, "/", -1)


def folder_of(path: Column) -> Column:
    """Return the parent directory with its trailing slash, or an empty string if the path has no slash."""
    return F.left(path, F.length(path) - F.length(file_name(path)))


def enclosing_folders(path: Column) -> Column:
    """Return all ancestor directories (path prefixes ending in a slash), outermost first."""
    return F.transform(
        F.regexp_extract_all(path, F.lit("/"), 0),
        lambda slash, depth: F.concat(
            F.call_function("substring_index", path, slash, depth + 1), slash
        ),
    )


def name_extension(path: Column) -> Column:
    """Return the lowercase extension after the last dot, or an empty string for ``README`` or ``.profile``."""
    return F.lower(F.regexp_extract(file_name(path), r"(?s)^.+\.([^.]*)\z", 1))


def is_hidden(path: Column) -> Column:
    """Check whether the name of the file or of any ancestor directory starts with an underscore or a dot."""
    return path.rlike(r"(?:^|/)[_.]")
