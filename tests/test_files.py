"""CSV tables keep every text as it is."""

from __future__ import annotations

import os
import tempfile

from sifter.sources import files


def test_csv_round_trip_keeps_every_value(spark):
    texts = [" edge ", "a\nb", "a\r\nb", "", None, 'q"x",y', "back\\slash\\", '""', " ", "\\N"]
    df = spark.createDataFrame(list(enumerate(texts)), "i int, s string")
    path = os.path.join(tempfile.mkdtemp(prefix="sifter-csv-"), "t")
    files.write_csv_table(df, path)
    assert [r["s"] for r in files.read_csv_table(spark, path, df.schema).orderBy("i").collect()] == texts
