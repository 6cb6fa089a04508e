"""Licence texts in documents; the documents are made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from sessionlake.llm.licences import TEXTS, licence_texts


def test_notices_and_whole_texts_in_any_layout(documents):
    mit = "The MIT Licence\n\nCopyright (c) 2020 A. N. Author\n\n" + TEXTS["MIT"].replace("\n", "  \n * ").lower()
    rows = [(1, "Some prose.\nReleased under the MIT License."), (2, "** LICENCED under CC BY-NC 4.0 **"), (3, mit), (4, mit + " More."),
            (5, "Prose that is licensed under the MIT License."), (6, None), (7, ""), (8, "***\n\n© 2020 Me"), (None, "licensed under MIT"),
            (9, "Licensed under CC BY 4.0\nLicensed under CC BY 4.0"), (10, "x " * 500000)]
    df = documents(rows).withColumns({"line": F.lit("own"), "licence": F.lit(1), "digest": F.lit(2)})
    assert sorted(map(tuple, licence_texts(df).collect()), key=str) == [
        (1, "MIT", 2), (2, "CC-BY-NC-4.0", 0), (3, "MIT", 0), (9, "CC-BY-4.0", 1), (9, "CC-BY-4.0", 2), (None, "MIT", 0)]


def test_own_list_and_empty_table(spark, documents):
    known = spark.createDataFrame([("house", "For the organisation only."), ("nothing", "--"), ("null", None)], "licence string, text string")
    assert list(map(tuple, licence_texts(documents([(1, "for the organization, only"), (2, "-")]), known).collect())) == [(1, "house", 0)]
    assert licence_texts(documents([])).count() == 0


def test_whole_texts_of_other_licences(documents):
    numbered = "BSD 3-Clause License\n\nCopyright (c) 2021, A. N. Author\nAll rights reserved.\n\n" + TEXTS["BSD-3-Clause"]
    starred = numbered.replace("1. ", "* ").replace("2. ", "* ").replace("3. Neither", "* Neither").replace("BSD 3-Clause License", "")
    rows = [(1, numbered), (2, starred), (3, TEXTS["Unlicense"]), (4, "Copyright 2020 Me\n" + TEXTS["BSD-2-Clause"].replace("\n", " ")), (5, numbered[:-90])]
    assert sorted(map(tuple, licence_texts(documents(rows)).where("line = 0").collect())) == [
        (1, "BSD-3-Clause", 0), (2, "BSD-3-Clause", 0), (3, "Unlicense", 0), (4, "BSD-2-Clause", 0)]
