"""Exports keep every text and replace earlier ones."""

from __future__ import annotations

from changeflow.sinks.files import export_csv, read_csv_export

# Made-up texts that CSV readers commonly change.
TEXTS = [None, "", " ", " a ", 'say "hi"', '"', "back\\slash", '\\"', "a,b", "one\r\ntwo", "\r", "\n",
         "x\ry", "# no comment", "Ünï 漢字", "\tTab\t"]


def test_csv_export_keeps_texts_and_replaces_the_earlier_one(spark, tmp_root):
    root, schema = f"{tmp_root}/export", "id bigint, text string"
    export_csv(spark.createDataFrame([(-1, "earlier")], schema), root)
    export_csv(spark.createDataFrame(list(enumerate(TEXTS)), schema).coalesce(1), root)
    rows = read_csv_export(spark, root, schema).collect()
    assert sorted(rows) == list(enumerate(TEXTS))
