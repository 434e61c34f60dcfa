"""Subject and teacher of a visit URL such as ``http://bigdata.example.cn/laozhao``.

A line is a visit when it starts with a URL scheme and ``://``. The subject is
the first label of the host (after optional user info), with case kept and
possibly empty; the teacher is the raw text after the line's last ``/``, so
it keeps any query or fragment and is empty after a trailing slash.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SCHEME_PATTERN = r"^[A-Za-z][A-Za-z0-9+.-]*://"
# Scheme, optional "user@", then the first host label (group 2), which may be empty.
VISIT_URL_PATTERN = SCHEME_PATTERN + r"([^/?#@]*@)?([^./:?#]*)"


def is_visit(line: Column) -> Column:
    """True when ``line`` is a well-formed visit URL; NULL lines give false.

    What follows the scheme may be anything, so only the scheme is matched.
    """
    return F.coalesce(line.rlike(SCHEME_PATTERN), F.lit(False))


def subject(line: Column) -> Column:
    return F.regexp_extract(line, VISIT_URL_PATTERN, 2)


def teacher(line: Column) -> Column:
    return F.substring_index(line, "/", -1)
