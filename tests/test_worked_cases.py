"""Reports on small tables whose results were worked out by hand."""

import datetime as dt

from plaintive.plans import labels

SITE = "https://www.sikayetler.example"


def _raw(spark, base, rows):
    spark.createDataFrame(rows, "title string, body string, link string, collected_at string").write.parquet(f"{base}/raw_complaints.parquet")


def test_texts_with_conflicting_labels(spark, tmp_path):
    rows = [("a", "orta", "Empathy"), ("a", "orta", "Empathy"), ("b", "orta", None), ("b", "dusuk", None), ("c", None, None), ("c", None, "Empathy")]
    spark.createDataFrame(rows, "clean_text string, severity string, servqual_dimension string").write.parquet(f"{tmp_path}/text_labels.parquet")
    got = sorted(tuple(r) for r in labels.conflicting_text_labels(spark, str(tmp_path)).collect())
    assert got == [("b", 2, 2, ["dusuk", "orta"], []), ("c", 2, 2, [], ["Empathy"])]
