"""Column functions on small made-up rows, including odd ones."""

from pyspark.sql import functions as F

from shelfwise.functions import measures
from shelfwise.functions.text import (
    csv_safe, file_name_of, is_usable_image_url, normalize_image, normalize_sku, truncate_text, warranty_phrase,
)


def one_col(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_normalize_sku(spark):
    raw = [" sn 1085 ", "SN1313Kích", "Brand SN1085", "N/A", "nan", "  ", None, "sn2055-b x", "ABC 12", " SN7\t"]
    got = one_col(spark, raw, normalize_sku)
    assert got == ["SN1085", "SN1313K", "SN1085", None, None, None, None, "SN2055-BX", "ABC12", "SN7"]
    # normalising a normalised key changes nothing
    again = one_col(spark, [g for g in got if g is not None], normalize_sku)
    assert again == [g for g in got if g is not None]


def test_normalize_image(spark):
    raw = [" //cdn.example.com/a.jpg ", "none", "N/A", "", None, "img/a.jpg", "https://x.example.com/b.png"]
    assert one_col(spark, raw, normalize_image) == [
        "https://cdn.example.com/a.jpg", None, None, None, None, "img/a.jpg", "https://x.example.com/b.png"]


def test_usable_image(spark):
    raw = ["http://a", "//a", "Not Found", "ftp://a", None, " https://a "]
    assert one_col(spark, raw, is_usable_image_url) == [True, True, False, False, False, True]


def test_warranty(spark):
    raw = ["has a 2 years warranty", "2-year warranty", "3 MONTH  WARRANTY!", "2years warranty", None]
    assert one_col(spark, raw, warranty_phrase) == [
        "2 Years Warranty", None, "3 Month  Warranty", "2Years Warranty", None]


def test_truncate_and_csv_safe(spark):
    long = "word " * 200
    got = one_col(spark, [long, " a\n\n b ", None], lambda c: truncate_text(c, 500))
    assert got[0] == long.strip()[:500] + "..." and got[1] == "a b" and got[2] is None
    assert one_col(spark, ['say "hi"\n there', "  ", None], csv_safe) == ["say 'hi' there", "N/A", "N/A"]


def test_file_name(spark):
    raw = ["https://example.com/a/b.jpg?v=1", "b.png", " n/a ", "", None]
    assert one_col(spark, raw, file_name_of) == ["b.jpg?v=1", "b.png", None, None, None]


def test_measures(spark):
    names = ["Tray 30 x 20 x 5 cm", "Bowl (8 3/4 Oz)", "Mug (25 cl)", "Plate 27.6cm", "Mug (12 Large)"]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    dims = measures.dimensions_cm(F.col("name"))
    rows = df.select(dims["length"], dims["width"], dims["height"],
                     measures.diameter_from_text(F.col("name")), measures.capacity_from_text(F.col("name"))).collect()
    assert tuple(rows[0]) == ("30 cm", "20 cm", "5 cm", "5 cm", None)
    assert rows[1][4] == "8 3/4 Oz" and rows[2][4] == "25 cl" and rows[3][3] == "27.6 cm" and rows[4][4] is None
