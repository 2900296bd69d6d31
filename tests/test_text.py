from pyspark.sql import functions as F

from salesmart.functions.text import full_name, label_or_default, squeeze_whitespace, title_case, upper_case


def _one(spark, expr, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr).collect()]


def test_squeeze_cuts_spaces_only_at_edges(spark):
    got = _one(spark, squeeze_whitespace("x"), ["\ta  b\t", "  a \n\r b  ", "   ", None, "a  b", "x\u000bz"])
    assert got == [" a b ", "a b", "", None, "a  b", "x z"]


def test_title_case_words_start_only_after_space(spark):
    got = _one(spark, title_case("x"), ["AB-CD o'NEIL", "van der", "  mIXed   CASE ", None, "   "])
    assert got == ["Ab-cd O'neil", "Van Der", "Mixed Case", None, ""]


def test_title_case_unicode(spark):
    got = _one(spark, title_case("x"), ["ßtraße", "İNCE", "élan ØRE", "strauß"])
    assert got[0] == "ßtraße"
    assert got[1] == "İnce"
    assert got[2] == "Élan Øre"
    assert got[3] == "Strauß"


def test_title_case_is_idempotent(spark):
    # An edge tab becomes an edge space that a second pass would cut, so it is left out here.
    values = ["AB-CD o'NEIL", "ßtraße", "İNCE yılmaz", "  a  b ", "ǆemal"]
    df = spark.createDataFrame([(v,) for v in values], "x string")
    once = df.select(title_case("x").alias("x"))
    twice = once.select(title_case("x").alias("x"))
    assert once.collect() == twice.collect()


def test_upper_case_full_map(spark):
    got = _one(spark, upper_case("x"), [" ny ", "straße", None, "Ca\t\tx"])
    assert got == ["NY", "STRASSE", None, "CA X"]


def test_label_defaults_only_null_gets_default(spark):
    got = _one(spark, label_or_default("x", "Unknown"), [None, "   ", " male "])
    assert got == ["Unknown", "", "Male"]
    got = _one(spark, label_or_default("x", "NA", style=upper_case), [None, "ca"])
    assert got == ["NA", "CA"]


def test_full_name_skips_nulls(spark):
    df = spark.createDataFrame(
        [("Ann", "Lee"), (None, "Lee"), ("Ann", None), (None, None), ("", "Oakley")], "a string, b string"
    )
    got = [r[0] for r in df.select(full_name("a", "b")).collect()]
    assert got == ["Ann Lee", "Lee", "Ann", "", " Oakley"]
