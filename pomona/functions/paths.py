"""Expressions over object keys and image origins."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Folder holding one sub-folder per image category.
TRAINING_ROOT = "input/images/Training/"
# Folder holding the stored feature Parquet files.
FEATURE_FILES_ROOT = "output/pca_parquet/parquet_files/"
# File name endings that mark an image, compared on the lower-cased key.
IMAGE_SUFFIXES = (".jpg", ".png", ".jpeg")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_image(path) -> Column:
    """Key ends with .jpg, .png or .jpeg, ignoring case."""
    low = F.lower(_col(path))
    cond = None
    for suffix in IMAGE_SUFFIXES:
        term = low.endswith(suffix)
        cond = term if cond is None else (cond | term)
    return cond


def is_parquet(path) -> Column:
    """Key ends with .parquet, case-sensitive."""
    return _col(path).endswith(".parquet")


def file_name(path) -> Column:
    """Text after the last '/'."""
    return F.substring_index(_col(path), "/", -1)


def label_under(path, root: str = TRAINING_ROOT) -> Column:
    """First folder below ``root``: null outside it and for files directly in it."""
    p = _col(path)
    rest = F.substring(p, len(root) + 1, 1 << 30)
    return F.when(p.startswith(root) & (F.instr(rest, "/") > 0),
                  F.substring_index(rest, "/", 1))


def in_category(path, label, root: str = TRAINING_ROOT) -> Column:
    """Key lies under ``root + label + '/'``; the final '/' keeps 'Apple' apart from 'Apple Red'."""
    lab = F.lit(label) if isinstance(label, str) else label
    return _col(path).startswith(F.concat(F.lit(root), lab, F.lit("/")))


def percent_decoded(uri) -> Column:
    """Undo percent-escapes; a literal '+' stays '+' (it is not a space here)."""
    return F.try_url_decode(F.replace(_col(uri), F.lit("+"), F.lit("%2B")))


def label_in_uri(uri, marker: str = "/" + TRAINING_ROOT) -> Column:
    """Category folder right after ``marker`` in a decoded URI, if another '/' follows."""
    decoded = percent_decoded(uri)
    pos = F.instr(decoded, marker)
    rest = F.substring(decoded, pos + len(marker), 1 << 30)
    return F.when((pos > 0) & (F.instr(rest, "/") > 0), F.substring_index(rest, "/", 1))


def key_of_uri(uri) -> Column:
    """Object key of a ``scheme://bucket/key`` URI: decoded, up to the third '/' removed."""
    decoded = percent_decoded(uri)
    head = F.substring_index(decoded, "/", 3)
    return F.when(F.size(F.split(decoded, "/")) > 3,
                  F.substring(decoded, F.length(head) + 2, 1 << 30))


def utc_day(ts) -> Column:
    """UTC calendar day of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))


def utc_hour_start(ts) -> Column:
    """Instant at the start of the UTC hour holding ``ts``."""
    hour = F.lit(3_600_000_000)
    return F.timestamp_micros(F.floor(F.unix_micros(_col(ts)) / hour) * hour)


def utc_minute_text(ts) -> Column:
    """'yyyy-MM-dd HH:mm' of an instant in UTC, seconds dropped."""
    micros = F.unix_micros(_col(ts))
    minute = F.floor(micros / F.lit(60_000_000))
    day = F.date_from_unix_date(F.floor(minute / 1440).cast("int"))
    rem = minute - F.floor(minute / 1440) * 1440
    return F.concat(F.date_format(day, "yyyy-MM-dd"), F.lit(" "),
                    F.lpad((F.floor(rem / 60)).cast("string"), 2, "0"), F.lit(":"),
                    F.lpad((rem % 60).cast("string"), 2, "0"))
