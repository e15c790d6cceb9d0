"""Measures read from product names and descriptions.

All are built-in regular-expression column functions.  Matching ignores
case; a value is written as the number plus its unit as found.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Length x width x height in centimetres, decimals allowed: "30 x 20.5 x 5 cm".
DIMS_CM = r"(?iU)(\d+(?:\.\d+)?)\s*x\s*(\d+(?:\.\d+)?)\s*x\s*(\d+(?:\.\d+)?)\s*cm"
# Integer dimensions after the Vietnamese size label: "Kích thước: 60x40x3cm".
DIMS_VI = r"(?U)Kích thước:\s*(\d+)x(\d+)x(\d+)\s*cm"
# A number followed by centimetres: "32 cm".
NUMBER_CM = r"(?iU)(\d+(?:\.\d+)?)\s*cm"
# A number, optional fraction, then a volume unit: "8 3/4 Oz", "25 cl".
CAPACITY = r"(?iU)(\d+(?:\.\d+)?(?:\s*\d+/\d+)?)\s*(cl|ml|oz|fl\s*oz)"

# Diameter cells that count as "not given".
DIAMETER_MISSING = ["", "N/A", "nan"]


def _group(c: Column, pattern: str, i: int) -> Column:
    v = F.regexp_extract(c, pattern, i)
    return F.when(v != "", v)


def dimensions_cm(c: Column) -> dict:
    """Length, width and height from the first 'N x N x N cm', each as 'N cm'."""
    return {
        k: F.when(_group(c, DIMS_CM, i).isNotNull(), F.concat(_group(c, DIMS_CM, i), F.lit(" cm")))
        for k, i in (("length", 1), ("width", 2), ("height", 3))
    }


def dimensions_vi(c: Column) -> dict:
    """Integer length, width and height after 'Kích thước:', each as 'Ncm'."""
    return {
        k: F.when(_group(c, DIMS_VI, i).isNotNull(), F.concat(_group(c, DIMS_VI, i), F.lit("cm")))
        for k, i in (("length", 1), ("width", 2), ("height", 3))
    }


def diameter_from_text(c: Column) -> Column:
    """The first number followed by 'cm', as 'N cm'."""
    n = _group(c, NUMBER_CM, 1)
    return F.when(n.isNotNull(), F.concat(n, F.lit(" cm")))


def diameter_or_from_name(given: Column, name: Column) -> Column:
    """The given diameter unless it is missing, else one read from the name."""
    missing = given.isNull() | given.isin(DIAMETER_MISSING)
    return F.when(missing, diameter_from_text(name)).otherwise(given)


def capacity_from_text(c: Column) -> Column:
    """The first number (optionally with a fraction) and volume unit, as 'N unit'."""
    n = _group(c, CAPACITY, 1)
    return F.when(n.isNotNull(), F.concat_ws(" ", n, _group(c, CAPACITY, 2)))
