"""Column expressions for parsing URLs."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

_HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def extract_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, or an empty string if there is none.

    The host runs from after the first ``://`` to the next ``/``, ``?`` or ``#``.
    """
    return ascii_lower(
        F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_PATH_PATTERN, 1)
    )


def extract_path(url: Column | str) -> Column:
    """Extract the path without the query or fragment, or an empty string if there is none."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_PATH_PATTERN, 2)


def domain_suffixes(host: str, max_labels: int) -> Column:
    """Return the host's domain suffixes, including itself, with at most ``max_labels`` labels."""
    num_labels = F.least(F.size(F.split(host, r"\.")), F.lit(max(max_labels, 1)))
    return F.transform(
        F.sequence(F.lit(1), num_labels),
        lambda n: F.call_function("substring_index", F.col(host), F.lit("."), -n),
    )
